"""BPE encoding and decoding of a corpus through a table of distinct words.

Texts are split into words once.  A block of documents keeps its words as numbers
into the block's own word list, and only these lists are shuffled: equal words of all
blocks meet in one task, which encodes each of them once.  The ids then return to
the blocks, which are stored in buckets and stay there, and take the words' places.  A very
common word costs one entry per block.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from starload.llm.staging import free_name, read_table, shuffle_parts, stage_by, text_of, tokenizer_file
from starload.llm.words import slices, split_words, word_encoder
from starload.llm.workers import release_memory, releasing

BLOCK_CHARS = 16_000_000  # a block is closed after so many characters; one document is never split
RUN_BITS = 32  # a row's place in its run of rows; the run's number stands above
DECODE_TOKENS = 500_000  # tokens that are decoded at a time, or one document


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _packed_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first all lowest bytes, then the next ones: small numbers compress well that way."""
    return _packed(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_unpacked(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _ragged(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs, each given by its start and length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The columns of ``docs`` without ``text``, and ``ids``: the ids of the whole text.

    ``tokenizer`` is a tokenizers file whose vocabulary marks word ends, readable on
    every executor.  Special tokens are not added; their names in a text become their
    ids.  A null or empty text gets an empty list.  Rows are kept as they are, repeated
    ones too.  A column of ``docs`` that is already named like ``ids`` is replaced.
    """
    parts = shuffle_parts(docs)
    keep = docs.drop(text, ids)
    own_names = ("_block", "_run", "_codes", "_part", "_words", "_places")
    block, run, codes, part, words, places = (free_name(keep, n) for n in own_names)
    own = StructType([
        StructField(block, StringType()), StructField(run, LongType()), StructField(codes, BinaryType()), StructField(part, IntegerType()),
        StructField(words, BinaryType()), StructField(places, BinaryType()),
    ])
    schema = StructType([*(StructField(f.name, f.dataType) for f in keep.schema), *own])
    kept = keep.columns
    n_keep = len(kept)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, name, size = _Numbers(), uuid.uuid4().hex, 0
        runs = 0

        def word_lists() -> Iterator[pa.RecordBatch]:
            found: list[list[str]] = [[] for _ in range(parts)]
            where: list[list[int]] = [[] for _ in range(parts)]
            for word, number in numbers.items():
                i = zlib.crc32(word.lower().rstrip(".,").encode("utf-8", "surrogatepass")) % parts
                found[i].append(word)
                where[i].append(number)
            used = [i for i in range(parts) if found[i]]
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.nulls(len(used), t) for t in kept_types),
                    pa.array([name] * len(used), pa.string()),
                    pa.nulls(len(used), pa.int64()),
                    pa.nulls(len(used), pa.binary()),
                    pa.array(used, pa.int32()),
                    pa.array([_packed(" ".join(found[i]).encode("utf-8", "surrogatepass")) for i in used], pa.binary()),
                    pa.array([_packed_numbers(np.diff(where[i], prepend=0)) for i in used], pa.binary()),
                ],
                names=schema.names,
            )

        kept_types: list[pa.DataType] = []
        for batch in batches:
            kept_types = [c.type for c in batch.columns[:n_keep]]
            start, coded = 0, []
            texts = batch.column(n_keep)
            for i in range(batch.num_rows):
                value = texts[i].as_py()
                found = [
                    np.fromiter(map(numbers.__getitem__, w), "<u4", len(w)) for w in map(split_words, slices(value))
                ]
                coded.append(np.concatenate(found))
                size += len(value)
                if size >= BLOCK_CHARS or i + 1 == batch.num_rows:
                    rows, n = batch.slice(start, i + 1 - start), i + 1 - start
                    # The first row of a run holds the words of all its rows, and in ``places`` how many each has.
                    rest = [None] * (n - 1)
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns[:n_keep], pa.array([name] * n, pa.string()),
                         pa.array((runs << RUN_BITS) + np.arange(n)),
                         pa.array([_packed_numbers(np.concatenate(coded)), *rest], pa.binary()), pa.nulls(n, pa.int32()),
                         pa.nulls(n, pa.binary()), pa.array([_packed_numbers(np.array([len(c) for c in coded])), *rest], pa.binary())],
                        names=schema.names,
                    )
                    start, coded, runs = i + 1, [], runs + 1
                if size >= BLOCK_CHARS:
                    yield from word_lists()
                    numbers, name, size = _Numbers(), uuid.uuid4().hex, 0
        if numbers:
            yield from word_lists()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for b, w, p in zip(*(c.to_pylist() for c in batch.columns)):
                found = _unpacked(w).decode("utf-8", "surrogatepass").split(" ")
                encoder.learn(found)
                data = [encoder.known[x] for x in found]
                lengths = np.array([len(x) // 4 for x in data], "<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b]), pa.array([p], pa.binary()), pa.array([_packed_numbers(lengths)], pa.binary()),
                     pa.array([_packed_numbers(np.frombuffer(b"".join(data), "<u4"))], pa.binary())],
                    names=["block", "places", "lengths", "word_ids"],
                )
        encoder.forget()  # no other task sees these words

    def put_back(rows: pa.Table, lists: pa.Table) -> pa.Table:
        release_memory()  # that of the block before
        where = [np.cumsum(_unpacked_numbers(x), dtype=np.int64) for x in lists["places"].to_pylist()]
        sizes = [_unpacked_numbers(x).astype(np.int64) for x in lists["lengths"].to_pylist()]
        flat = np.concatenate([_unpacked_numbers(x) for x in lists["word_ids"].to_pylist()]).astype(np.int32)
        order = np.concatenate(where)
        size = np.concatenate(sizes)
        lengths, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        lengths[order], starts[order] = size, np.cumsum(size) - size
        ends, filled = [0], 0
        runs = {
            number >> RUN_BITS: (_unpacked_numbers(code), np.concatenate([[0], np.cumsum(_unpacked_numbers(counts), dtype=np.int64)]))
            for number, code, counts in zip(*(rows[c].to_pylist() for c in (run, codes, places))) if code is not None
        }
        found = np.zeros(sum(int(lengths[numbers].sum()) for numbers, _ in runs.values()), np.int32)
        for number in rows[run].to_pylist():
            (all_numbers, bounds), row = runs[number >> RUN_BITS], number & ((1 << RUN_BITS) - 1)
            numbers = all_numbers[bounds[row] : bounds[row + 1]]
            own = flat[_ragged(lengths[numbers], starts[numbers])]
            found[filled : filled + len(own)] = own
            filled += len(own)
            ends.append(filled)
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
        return pa.table([*(rows[c] for c in kept), column], names=[*kept, ids])

    texts = docs.select(*(F.col(f"`{c}`") for c in keep.columns), text_of(text).alias(codes))
    table = stage_by(texts.mapInArrow(releasing(split), schema), "word-blocks", block, parts)
    lists = table.where(F.col(part).isNotNull()).repartition(parts, part).select(block, words, places)
    found = lists.mapInArrow(releasing(look_up), "block string, places binary, lengths binary, word_ids binary")
    rows = table.where(F.col(part).isNull()).select(*(F.col(f"`{c}`") for c in keep.columns), block, run, codes, places)
    out = StructType([*(StructField(f.name, f.dataType) for f in keep.schema), StructField(ids, ArrayType(IntegerType()))])
    return rows.groupBy(block).cogroup(found.groupBy("block")).applyInArrow(put_back, out)


def pieces(tokenizer: str) -> list[str | None]:
    """The piece of every id, from a vocabulary file; its length is the vocabulary's."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    if model.decoder is not None:
        raise ValueError(f"{tokenizer}: only vocabularies without a decoder of their own are joined with blanks")
    vocabulary = model.get_vocab(with_added_tokens=True)
    out: list[str | None] = [None] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        out[i] = piece
    return out


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: every id joined to its piece, the pieces in order with blanks between them.

    The id-to-piece table has one entry per vocabulary item, so every task holds all of
    it and joins by position.  Ids outside the vocabulary are left out, as are null ids.
    A null list gives an empty text.  A column already named like ``text`` is replaced.
    """
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer))
    rest = encoded.drop(text)
    names = [*rest.columns, text]
    at = names.index(ids)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(table.value, pa.string())
        for whole in batches:
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(whole.column(at)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < whole.num_rows:
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + DECODE_TOKENS, "right")))
                batch = whole.slice(start, end - start)
                lists = batch.column(at)
                rows, flat = pc.list_parent_indices(lists), lists.flatten()
                inside = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(known))), False)
                found = known.take(flat.filter(inside))
                good = found.is_valid()
                counts = np.bincount(rows.filter(inside).filter(good).to_numpy(), minlength=batch.num_rows)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                joined = pc.binary_join(pa.ListArray.from_arrays(ends, found.filter(good)), " ")
                yield pa.RecordBatch.from_arrays([*batch.columns, joined], names=names)
                start = end

    return rest.mapInArrow(releasing(join), StructType([*(StructField(f.name, f.dataType) for f in rest.schema), StructField(text, StringType())]))


def encode_and_decode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, tokenizer_file()), tokenizer_file())
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
