"""Token-id files with random access to every token.

``write_token_files`` encodes texts and writes their ids in ascending key
order; ``read_token_files`` returns every document's ids from the files.

A file holds one run of documents as *directly addressable codes*.  An id is cut
into chunks of ``CHUNK_BITS``.  Level 0 stores the lowest chunk of every id;
a bitmap says which ids go on, and the next level stores only their next chunk.
A rank directory counts the set bits before every block of the bitmap, so the
place of any id's next chunk is one look-up and a count within one block.

Layout, little-endian: magic, header length (uint32), JSON header, then the sections
that the header names with offset and length, counted from the header's end.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.staging import read_table, shuffle_parts, stage, text_of, tokenizer_file
from starload.llm.words import word_encoder
from starload.runtime import new_folder

MAGIC = b"DACTOKS1"
CHUNK_BITS = (10, 6, 16)  # widths of the levels, even numbers up to 16; together they hold any 32-bit id
RANK_BLOCK = 512  # bits of a bitmap between two entries of its rank directory
FILE_TOKENS = 4_000_000  # a file is closed once it holds so many; one document is never split


def _pack(values: np.ndarray, bits: int) -> bytes:
    """Numbers of ``bits`` bits each, without gaps: every four of them fill ``bits / 2`` bytes."""
    fours = np.zeros(-(-len(values) // 4) * 4, np.uint64)
    fours[: len(values)] = values
    fours = fours.reshape(-1, 4)
    joined = fours[:, 0].copy()
    for i in range(1, 4):
        joined |= fours[:, i] << np.uint64(i * bits)
    return joined.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : bits // 2].tobytes()


def _unpack(data: np.ndarray, bits: int, start: int, end: int) -> np.ndarray:
    """Numbers ``start`` to ``end`` of a packed section."""
    first, last = start // 4, -(-end // 4)
    wide = np.zeros((last - first, 8), np.uint8)
    wide[:, : bits // 2] = data[first * bits // 2 : last * bits // 2].reshape(-1, bits // 2)
    joined = wide.view("<u8")
    out = (joined >> np.arange(0, 4 * bits, bits, dtype=np.uint64)) & np.uint64((1 << bits) - 1)
    return out.astype(np.uint32).ravel()[start - 4 * first : end - 4 * first]


def encode_file(ids: np.ndarray, keys: list[int | None], starts: np.ndarray) -> bytes:
    """The bytes of one file; ``starts`` has one entry more than there are documents."""
    sections: list[tuple[str, bytes]] = [
        ("keys", np.array([k or 0 for k in keys], "<i8").tobytes()),
        ("null_keys", np.array([k is None for k in keys], np.uint8).tobytes()),
        ("starts", starts.astype("<i8").tobytes()),
    ]
    rest = ids.astype(np.uint32)
    for level, bits in enumerate(CHUNK_BITS):
        sections.append((f"chunks{level}", _pack(rest & np.uint32((1 << bits) - 1), bits)))
        rest = rest >> np.uint32(bits)
        goes_on = rest > 0
        if level + 1 < len(CHUNK_BITS):
            padded = np.zeros(-(-len(rest) // RANK_BLOCK) * RANK_BLOCK, bool)
            padded[: len(rest)] = goes_on
            counts = padded.reshape(-1, RANK_BLOCK).sum(axis=1, dtype=np.int64)
            sections.append((f"more{level}", np.packbits(padded, bitorder="little").tobytes()))
            sections.append((f"rank{level}", np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes()))
        rest = rest[goes_on]
    places, at = {}, 0
    for name, data in sections:
        places[name] = [at, len(data)]
        at += len(data)
    header = json.dumps({"bits": CHUNK_BITS, "block": RANK_BLOCK, "tokens": len(ids), "at": places}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *(data for _, data in sections)])


class TokenFile:
    """One file's bytes, read in place; ``tokens`` decodes nothing outside the range asked for."""

    def __init__(self, data: bytes):
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        length = struct.unpack_from("<I", data, len(MAGIC))[0]
        begin = len(MAGIC) + 4 + length
        header = json.loads(data[len(MAGIC) + 4 : begin])
        self.bits, self.block, self.n_tokens = header["bits"], header["block"], header["tokens"]
        raw = np.frombuffer(data, np.uint8)
        self._at = {k: raw[begin + at : begin + at + size] for k, (at, size) in header["at"].items()}
        nulls = self._at["null_keys"]
        self.keys = [None if gone else k for k, gone in zip(self._at["keys"].view("<i8").tolist(), nulls.tolist())]
        self.starts = self._at["starts"].view("<i8")

    def _rank(self, level: int, place: int) -> int:
        """Ids before ``place`` of a level that go on to the next one."""
        whole = place // self.block
        bits = self._at[f"more{level}"][whole * self.block // 8 : (place + 7) // 8]
        inside = np.unpackbits(bits, bitorder="little")[: place - whole * self.block]
        return int(self._at[f"rank{level}"].view("<u4")[whole]) + int(inside.sum())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file."""
        out = np.zeros(end - start, np.uint32)
        where, shift = np.arange(end - start), 0
        for level, bits in enumerate(self.bits):
            if start >= end:
                break
            out[where] |= _unpack(self._at[f"chunks{level}"], bits, start, end) << np.uint32(shift)
            shift += bits
            if level + 1 < len(self.bits):
                more = np.unpackbits(self._at[f"more{level}"][start // 8 : (end + 7) // 8], bitorder="little")
                where = where[more[start % 8 :][: end - start] > 0]
                start, end = self._rank(level, start), self._rank(level, end)
        return out


def write_token_files(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Encode ``text`` and write the ids to files under ``folder``, in ascending ``key`` order.

    ``tokenizer`` is a tokenizers file whose vocabulary marks word ends; it must be
    readable on every executor.  ``end_id`` is appended to each document.
    Returns the manifest: one row per file with ``path``, ``part``, ``part_file``, ``docs``,
    ``tokens`` and ``start``, the number of tokens in all earlier files.

    Null keys come first.  Rows with one key follow each other in the order of their
    texts; equal rows are all written.  A null text counts as empty.
    Other columns are not used.  An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    rows = docs.select(F.col(key).cast("long").alias("key"), text_of(text).alias("text"))
    tie = F.xxhash64("text")
    ranged = rows.repartitionByRange(shuffle_parts(docs), "key", tie, F.monotonically_increasing_id())
    ordered = ranged.sortWithinPartitions("key", tie, "text").withColumn("part", F.spark_partition_id())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encoder = word_encoder(tokenizer)
        end = b"" if end_id is None else struct.pack("<I", end_id)
        keys: list[int | None] = []
        codes: list[bytes] = []
        size = count = part = 0

        def close() -> pa.RecordBatch:
            nonlocal count
            path = f"{folder}/{part:06d}-{count:06d}-{uuid.uuid4().hex[:12]}.dac"
            ids = np.frombuffer(b"".join(codes), "<u4")
            starts = np.concatenate([[0], np.cumsum([len(c) // 4 for c in codes])])
            store, inner = fs.FileSystem.from_uri(path)
            store.create_dir(inner.rpartition("/")[0], recursive=True)
            with store.open_output_stream(inner) as out:
                out.write(encode_file(ids, keys, starts))
            row = {"path": [path], "part": [part], "part_file": [count], "docs": [len(keys)], "tokens": [len(ids)]}
            count += 1
            keys.clear()
            codes.clear()
            return pa.RecordBatch.from_pydict(row, schema=written)

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(2)[0].as_py()
            for k, code in zip(batch.column(0).to_pylist(), encoder.encode_many(batch.column(1).to_pylist())):
                keys.append(k)
                codes.append(code + end)
                size += len(codes[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    size = 0
        if keys:
            yield close()

    written = pa.schema([("path", pa.string()), ("part", pa.int64()), ("part_file", pa.int64()),
                         ("docs", pa.int64()), ("tokens", pa.int64())])
    files = stage(ordered.mapInArrow(write, "path string, part long, part_file long, docs long, tokens long"), "token-manifest")
    before = Window.orderBy("part", "part_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, name: str = "doc_id") -> DataFrame:
    """One row per document of the files: its key, ``start`` over all files, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  The key column is named ``name``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_stream(inner) as source:
                    file = TokenFile(source.read())
                for i in range(0, len(file.keys), 500):
                    bounds = file.starts[i : i + 501]
                    run = file.tokens(int(bounds[0]), int(bounds[-1])).astype("<u4").tobytes()
                    ends = ((bounds - bounds[0]) * 4).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.keys[i : i + 500], pa.int64()),
                            pa.array(bounds[:-1] + start),
                            pa.array(np.diff(bounds)),
                            pa.array([run[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                        ],
                        names=[name, "start", "n_tokens", "ids"],
                    )

    files = manifest.select("path", "start").repartition(shuffle_parts(manifest))
    return files.mapInArrow(read, f"`{name}` long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents to token files and read back where each one lies, with a checksum of its ids."""
    docs = read_table(spark, source_dir, "documents")
    rows = read_token_files(write_token_files(docs, tokenizer_file(), end_id=1))
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
