"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are linked.  Each fingerprint gets a table of its bit
distances to fixed reference fingerprints (pivots), and only these tables choose the pairs.  A pivot
has bits in one 16-bit quarter only, so its distance, less that to the pivot without bits, depends on that quarter
alone.  Two differing bits leave the distances of at least two quarters as they are: candidates agree in
those.  Of the candidates, pairs whose distances to any pivot differ by more than the limit cannot
be within it, and are dropped before the exact comparison.

A bucket with more than ``BUCKET`` fingerprints is not paired up.  Its members are joined through
every fingerprint one bit away from them instead: two fingerprints within two bits always have such a
neighbour in common, and no neighbour has more than 65 members.  Both ways find the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starload.llm.components import connected_components
from starload.llm.staging import free_name, read_table, stage, text_of
from starload.llm.workers import releasing

BUCKET = 64  # largest number of fingerprints in a bucket that are compared pair by pair
MAX_BITS = 2  # the buckets and the one-bit neighbours are complete up to this distance
WORDS = 200_000  # words of a text that are hashed at a time
#: Reference patterns for a quarter.  The distances to all of them tell any two 16-bit values apart, which keeps
#: buckets small; with other patterns there are other candidates, but the same links.
PATTERNS = [0xD9C2, 0xA310, 0x82DA, 0x4511, 0x4ECE, 0x0A7E, 0x1343, 0x043C, 0x2CDF, 0xD032, 0xA640, 0xE9AA]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text over word shingles, repeats included.

    A-Z count as lower case; words lie between ASCII white space.  Shingles are joined with
    single blanks and hashed with XXH64.  A bit is set if it is set in over half of the
    hashes.  A shorter text is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), seed) if words else 0
    total = len(words) - shingle + 1
    counts = np.zeros((8, 256), np.int64)
    for first in range(0, total, WORDS):
        part = words[first : first + WORDS + shingle - 1]
        joined = b" ".join(part)
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(sizes + 1) - 1
        bounds = zip((ends - sizes).tolist(), ends[shingle - 1 :].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in bounds], "<u8")
        for i, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[i] += np.bincount(column, minlength=256)
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return int(np.packbits(2 * (counts @ bits).ravel() > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, shingle: int, keep_text: bool = True) -> DataFrame:
    """Add the fingerprint of ``text`` as a signed long; a null text counts as empty."""
    kept = docs.columns if keep_text else [c for c in docs.columns if c != text]
    value = free_name(docs, "_text")
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), text_of(text).alias(value))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signed(fingerprint(x.as_py(), shingle)) for x in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names=[*kept, name])

    fields = [StructField(c, docs.schema[c].dataType) for c in kept]
    return rows.mapInArrow(releasing(add), StructType([*fields, StructField(name, LongType())]))


def pivot_distances(fp: str, patterns: list[int] = PATTERNS) -> Column:
    """Bit distances to the pivot without bits, then to every pattern in each quarter from the lowest on."""
    pivots = [0, *(p << shift for shift in (0, 16, 32, 48) for p in patterns)]
    return F.array(*(F.bit_count(F.col(fp).bitwiseXOR(F.lit(_signed(p)))).cast("byte") for p in pivots))


def pivot_buckets(fingerprints: DataFrame, patterns: list[int] = PATTERNS) -> DataFrame:
    """``fp`` with its six buckets, ``kind`` and ``at``: one for every two quarters, by their pivots' distances."""
    table = fingerprints.select("fp", pivot_distances("fp", patterns).alias("far"))
    n = len(patterns)
    own = [F.transform(F.slice("far", 2 + n * i, n), lambda d: d - F.col("far")[0]) for i in range(4)]
    keys = [F.struct(F.lit(i).alias("kind"), F.xxhash64(own[a], own[b]).alias("at")) for i, (a, b) in enumerate(combinations(range(4), 2))]
    return table.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.*")


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, patterns: list[int] = PATTERNS) -> DataFrame:
    """``node`` and ``component`` for every fingerprint with another one within ``max_bits``.

    ``fingerprints`` has one column of distinct signed longs.  Components are numbered by
    their smallest fingerprint.  ``max_bits`` is at most 2.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    keyed = pivot_buckets(fingerprints.toDF("fp"), patterns)
    sizes = keyed.groupBy("kind", "at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stage(keyed.join(stage(sizes, "simhash-buckets"), ["kind", "at"]), "simhash-shared")

    small = shared.where(F.col("n") <= BUCKET).withColumn("far", pivot_distances("fp", patterns))
    other = small.select("kind", "at", F.col("fp").alias("fp2"), F.col("far").alias("far2"))
    near_pivots = F.forall(F.zip_with("far", "far2", lambda a, b: F.abs(a - b)), lambda gap: gap <= max_bits)
    pairs = small.join(other, ["kind", "at"]).where((F.col("fp") < F.col("fp2")) & near_pivots)
    links = pairs.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_bits).select("fp", "fp2")

    crowded = shared.where(F.col("n") > BUCKET).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    around = crowded.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"), (F.col("flip") != 0).cast("int").alias("off"))
    if max_bits == 2:
        meeting = around.groupBy("near").agg(F.collect_list("fp").alias("all")).where(F.size("all") > 1)
        stars = meeting.select(F.array_min("all").alias("fp"), F.explode("all").alias("fp2"))
    else:  # one bit apart: one of the two is the meeting point itself
        stars = around.where(F.col("off") <= max_bits).join(crowded.withColumnRenamed("fp", "near"), "near").select("fp", F.col("near").alias("fp2"))
    return connected_components(links.unionByName(stars))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` as 16 hex digits, and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key reachable over links, the document's own
    included.  Null keys are no candidates for it, so a group of them has a null id.
    Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows stay.
    """
    rows = stage(with_fingerprints(docs.select(F.col(key), F.col(text)), text, "_fp", shingle, keep_text=False), "fingerprints")
    per_print = stage(rows.groupBy("_fp").agg(F.min(key).alias("_first")), "distinct-fingerprints")
    linked = stage(link_fingerprints(per_print.select("_fp"), max_bits), "simhash-components")
    groups = linked.join(per_print, F.col("node") == F.col("_fp"))
    lowest = groups.groupBy("component").agg(F.min("_first").alias("component_id"))
    merged = linked.join(lowest, "component").select(F.col("node").alias("_fp"), F.col("component_id").alias("_merged"), F.lit(True).alias("_linked"))
    ids = stage(per_print.join(merged, "_fp", "left").select("_fp", F.when(F.col("_linked"), F.col("_merged")).otherwise(F.col("_first")).alias("component_id")), "simhash-ids")
    return rows.join(ids, "_fp").select(key, F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest key.

    Null keys come last; of rows with equal keys any one stays.
    """
    fp, name = free_name(docs, "_fp"), [free_name(docs, f"_name{i}") for i in (1, 2)]
    named = docs.withColumns({n: F.xxhash64(F.lit(i), F.col(key), text_of(text)) for i, n in enumerate(name)})
    rows = stage(with_fingerprints(named.select(key, text, *name), text, fp, shingle, keep_text=False), "fingerprints")
    order = F.struct(F.col(key).isNull(), F.col(key), *name)
    per_print = stage(rows.groupBy(F.col(fp).alias("_print")).agg(F.min(order).alias("_first")), "distinct-fingerprints")
    linked = link_fingerprints(per_print.select("_print"), max_bits)
    groups = per_print.join(linked, F.col("_print") == F.col("node"), "left")
    first = groups.groupBy(F.coalesce("component", "_print")).agg(F.min("_first").alias("_first"))
    copies = rows.groupBy(*name).agg(F.count(F.lit(1)).alias("_copies"))
    kept = stage(first.select(*[F.col("_first").getField(n).alias(n) for n in name]).join(copies, name), "simhash-kept")
    out = named.join(kept.where("_copies = 1"), name, "left_semi")
    repeated = kept.where("_copies > 1")
    if not repeated.isEmpty():  # equal key and text: one of them stays
        out = out.unionByName(named.join(repeated, name, "left_semi").dropDuplicates(name))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
