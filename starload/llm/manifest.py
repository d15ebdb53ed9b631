"""A Merkle manifest of a table: one digest for all rows, and a short proof for each row.

Every row is a leaf.  Within a group, leaves stand in order and every two neighbours are
hashed into a parent until one digest is left; a last node without a neighbour is hashed
alone.  The groups' digests are hashed into one root in the same way.

The tree is stored as records from a digest to what is below it.  A record covers up to
``DIGIT`` levels, so it holds at most ``2 ** DIGIT`` children, and a tree over any number
of rows is a few record tables deep.  A proof is found by descending from the root: each
record is looked up by its digest, the row's rank says which child to take (one digit of the
rank per record), the children not taken are collected, and the collected parts are put
in order from the leaf upwards at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.staging import read_table, stage

DIGIT = 10  # levels of the tree in one record
ROOT = "root"  # name of the tree over the groups' digests
_ROW = (1 << 33) - 1  # monotonically_increasing_id keeps the row within its partition in these bits


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, concatenated."""
    return F.sha2(F.concat(*parts), 256)


def field(column: Column) -> Column:
    """A value that cannot run into the next one: its length in bytes, a colon and the value; ``-`` for null."""
    text = column.cast("string")
    return F.when(column.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


@dataclass
class Manifest:
    """Leaves with their places, and one table of records for each step down from the root.

    ``leaves``: the rows' own columns, ``tree`` and ``rank``; ``groups``: the top ``digest`` of each
    ``member`` tree, as leaves of the upper one; ``records`` and ``root_records``:
    ``digest`` and ``levels``, the digests below it from the children upwards, lowest step first.
    ``root`` is null for an empty table.
    """

    leaves: DataFrame
    groups: DataFrame
    records: list[DataFrame]
    root_records: list[DataFrame]
    root: str | None


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``rank`` from 0 within each ``tree``, in ascending ``order``, without a group in one task."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW))
    placed = stage(ranged.withColumn("part", F.spark_partition_id()).withColumn("row", row), "leaves")
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    starts = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(stage(starts, "leaf-runs"), ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _parents(level: Column) -> Column:
    """The digests of every two neighbours of a level."""
    pairs = F.sequence(F.lit(0), ((F.size(level) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit(""))))


def _build(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top digest of every tree (``tree``, ``digest``), and the records of each step, lowest first."""
    totals = stage(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("total")), "tree-sizes")
    largest = totals.agg(F.max("total")).first()[0] or 0
    nodes, records = nodes.join(totals, "tree"), []
    while True:
        members = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        blocks = nodes.groupBy("tree", "total", F.shiftright("rank", DIGIT).alias("block")).agg(members.alias("members"))
        height = F.least(F.lit(DIGIT), F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0))
        steps = F.slice(F.array(*[F.lit(i) for i in range(DIGIT)]), F.lit(1), height)
        children = F.array(F.transform("members", lambda m: m["digest"]))
        levels = F.reduce(steps, children, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
        made = stage(blocks.select("tree", "total", "block", levels.alias("levels")), "tree-levels")
        tops = made.withColumn("digest", F.element_at(F.element_at("levels", -1), 1))
        records.append(tops.groupBy("digest").agg(F.first("levels").alias("levels")))  # equal contents are stored once
        nodes = tops.select("tree", F.col("block").alias("rank"), "digest", F.ceil(F.col("total") / (1 << DIGIT)).alias("total"))
        largest = -(-largest // (1 << DIGIT))
        if largest <= 1:
            return nodes.select("tree", "digest"), [stage(r, "tree-records") for r in records]


def build_manifest(leaves: DataFrame, group: str, order: list[str]) -> Manifest:
    """Build the trees over ``leaves``, which have a ``digest`` each.

    Leaves of one ``group`` value form a tree, ascending by ``order`` and then by digest; repeated
    rows are leaves of their own.  Groups are ordered by their text's bytes, null first.
    """
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    placed = stage(_ranked(leaves.withColumn("tree", tree), [*order, "digest"]), "ranked-leaves")
    tops, records = _build(placed.select("tree", "rank", "digest"))
    tops = stage(tops.select(F.lit(ROOT).alias("tree"), F.col("tree").alias("member"), "digest"), "group-digests")
    groups = stage(_ranked(tops, ["member"]), "ranked-groups")
    top, root_records = _build(groups.select("tree", "rank", "digest"))
    found = top.first()
    return Manifest(placed, groups, records, root_records, found and found["digest"])


def _siblings(levels: Column, place: Column) -> Column:
    """What stands beside the way up from a child: per level the neighbour on the left or on the right."""
    def beside(level: Column, i: Column) -> Column:
        at = F.call_function("shiftright", place, i)
        odd = at.bitwiseAND(F.lit(1)) == 1
        left, right = F.when(odd, F.get(level, at - 1)), F.when(~odd, F.get(level, at + 1))
        return F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _descend(at: DataFrame, records: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """From nodes (``tree``, ``rank``, ``digest``, ``path``) down to the lowest records, by the digits of the ``wanted`` ranks."""
    for step in range(len(records) - 1, 0, -1):
        held = at.join(records[step], "digest").withColumn("place", F.explode(F.sequence(F.lit(0), F.size(F.col("levels")[0]) - 1)))
        down = held.select(
            "tree", (F.shiftleft("rank", DIGIT) + F.col("place")).alias("rank"), F.get(F.col("levels")[0], F.col("place")).alias("digest"),
            F.concat("path", F.array(_siblings(F.col("levels"), F.col("place")))).alias("path"))
        prefixes = wanted.select("tree", F.shiftright("rank", DIGIT * step).alias("rank")).distinct()
        at = stage(down.join(prefixes, ["tree", "rank"], "left_semi"), "tree-paths")
    return at.join(records[0], "digest").select("tree", F.col("rank").alias("block"), "levels", "path")


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The proof of every requested leaf: ``requests`` (rows of ``manifest.leaves``) with ``subroot`` and ``proof``.

    ``proof`` lists, from the leaf to the root, the digests to put to the left and to the right before
    hashing; both are empty for a node that is hashed alone.
    """
    place = F.col("rank").bitwiseAND(F.lit((1 << DIGIT) - 1)).cast("int")

    def ask(asking: DataFrame, found: DataFrame) -> DataFrame:
        both = asking.withColumn("block", F.shiftright("rank", DIGIT)).join(found, ["tree", "block"])
        parts = F.concat("path", F.array(_siblings(F.col("levels"), place)))
        return both.withColumn("path", parts).drop("block", "levels")

    def start(nodes: DataFrame) -> DataFrame:
        return nodes.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")

    spark = requests.sparkSession
    kind = "array<array<struct<left:string,right:string>>>"
    top = spark.range(1).select(F.lit(ROOT).alias("tree"), F.lit(manifest.root).cast("string").alias("digest"), F.array().cast(kind).alias("path"))
    groups = manifest.groups
    subtrees = stage(ask(groups, _descend(start(top), manifest.root_records, groups)), "group-paths")
    begin = subtrees.select(F.col("member").alias("tree"), "digest", "path")
    found = _descend(start(begin), manifest.records, requests)
    subroots = begin.select("tree", F.col("digest").alias("subroot"))
    return ask(requests, found.join(subroots, "tree")).withColumn("proof", F.flatten(F.reverse("path"))).drop("path")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.reduce(proof, leaf, lambda got, step: digest(step["left"], got, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fields_digest(columns: list[Column]) -> Column:
    """A row's digest over the given columns, which can't be moved from one column to the next."""
    return digest(*[field(c) for c in columns])


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A manifest of all documents by language, and a check of every document's proof.

    To show that a changed row is noticed, about a seventh of the documents is checked with a text length
    that is one too large.  Their ``folded_root`` differs from ``root`` and they are not ``verified``.
    """
    docs = read_table(spark, source_dir, "documents")
    row = lambda n_chars: fields_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", row(F.col("n_chars")).alias("digest"), row(claimed).alias("claimed"))
    manifest = build_manifest(leaves, "lang", ["doc_id"])
    proofs = prove(manifest, manifest.leaves)
    checked = proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
                            proof_digest(F.col("proof")).alias("proof_sha256"), fold(F.col("claimed"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
