"""Repeated runs of lines across documents: the first copy stays, later ones are deleted.

All documents' lines form one sequence, in the order of the document ids.  Runs of
1, 2, 4, ... lines get ranks by prefix doubling: a run's rank is made from the ranks of its
two halves.  Runs with one rank are suffixes with at least that common prefix (an
LCP interval), and the rank is the position of the interval's first member.  That
names the earlier copy at once, so no global sort is needed.  Only runs that occur twice
are doubled again, and the rounds end with the longest repeated run.

Where the following lines repeat the same earlier copy, their runs join to one maximal
repeated run.  Short lines can belong to a run of any length whose parts were first seen in
different places.  Such a run is named by two ranks, of the longest doubled run that starts
it and the one that ends it, which may overlap.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.staging import free_name, read_table, stage, text_of

MIN_WORDS = 5  # a repeated run with fewer words is left alone: short lines repeat by chance
#: Thai to Khmer, kana and Han characters: scripts that put no blanks between words.
_DENSE = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: A word: two characters of such a script, or up to 30 others without white space, so a long line always has several.
WORD = rf"[{_DENSE}]{{1,2}}|[^{_DENSE}\s\p{{Z}}]{{1,30}}"


def _identity(key: str, text: Column) -> list[Column]:
    """128 bits that name a row by its id and text."""
    return [F.xxhash64(F.lit(i), F.col(key), text) for i in (1, 2)]


def _numbered_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line: position ``at``, its document's first position and end, two line hashes and its words."""
    body = text_of(text)
    words = lambda x: F.regexp_count(x, F.lit(WORD))
    line = lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b"), words(x).cast("int").alias("words"))
    first, second = _identity(key, body)
    per_doc = docs.select(F.col(key).alias("key"), first.alias("id1"), second.alias("id2"), F.transform(F.split(body, "\n"), line).alias("lines"))
    per_doc = stage(per_doc.groupBy("id1", "id2").agg(F.first("key").alias("key"), F.first("lines").alias("lines")), "line-hashes")
    order = [F.col("key").asc_nulls_last(), "id1", "id2"]
    ordered = per_doc.repartitionByRange(*order).sortWithinPartitions(*order)
    lines = ordered.select("id1", "id2", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "line"))
    at = F.monotonically_increasing_id()
    numbered = lines.select(at.alias("at"), "pos", "n", "id1", "id2", "line.*")
    return stage(numbered.withColumn("start", F.col("at") - F.col("pos")).withColumn("end", F.col("start") + F.col("n")), "lines")


def _ranked(runs: DataFrame, halves: list[str]) -> DataFrame:
    """Runs that occur at least twice, with ``rank``: the position of the first one."""
    first = runs.groupBy(*halves).agg(F.min("at").alias("rank"), F.count(F.lit(1)).alias("copies"))
    repeated = stage(first.where("copies > 1").drop("copies"), "line-ranks")
    return stage(runs.join(repeated, halves).select("at", "start", "end", "line_words", "words", "rank"), "line-runs")


def doubled_runs(lines: DataFrame) -> DataFrame:
    """Runs of 1, 2, 4, ... lines (``size``) that occur twice or more, with the ``rank`` that equal runs share."""
    size = 1
    runs = _ranked(lines.withColumn("line_words", F.col("words")), ["a", "b"])
    levels = runs.withColumn("size", F.lit(size).cast("long"))
    while not runs.isEmpty():
        next_half = Window.partitionBy("start").orderBy("at").rangeBetween(size, size)
        pairs = runs.withColumn("after", F.max("rank").over(next_half)).withColumn("more", F.max("words").over(next_half))
        doubled = pairs.where("after is not null").withColumn("words", F.col("words") + F.col("more"))
        runs = _ranked(doubled.withColumnRenamed("rank", "before"), ["before", "after"])
        size *= 2
        levels = levels.unionByName(runs.withColumn("size", F.lit(size).cast("long")))
    return levels


def repeated_runs(levels: DataFrame) -> DataFrame:
    """Maximal runs of lines that follow one earlier copy: ``start`` of the document, ``low``, ``high`` and ``words``."""
    levels = levels.where("rank < at")
    longest = levels.groupBy("start", "at").agg(F.max_by(F.struct("rank", "size", "words", "line_words"), "size").alias("run")).select("start", "at", "run.*")
    in_doc = Window.partitionBy("start").orderBy("at")
    goes_on = (F.lag("at").over(in_doc) == F.col("at") - 1) & (F.lag("rank").over(in_doc) == F.col("rank") - 1)
    chained = longest.withColumn("chain", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_doc))
    before = Window.partitionBy("start", "chain").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.sum("line_words").over(before), F.lit(0)) + F.col("words")
    return chained.withColumn("reach", reach).groupBy("start", "chain").agg(
        F.min("at").alias("low"), F.max(F.col("at") + F.col("size")).alias("high"), F.max("reach").alias("words")
    )


def repeated_short_lines(levels: DataFrame, min_words: int) -> DataFrame:
    """Runs of several lines that just reach ``min_words`` and occur earlier: ``start``, ``low`` and ``high``.

    For every line these are the shortest run that ends with it and the shortest that starts with it.
    Every repeated run of ``min_words`` or more is made up of such runs and of lines that are long enough alone.
    """
    in_doc = Window.partitionBy("start").orderBy("at")
    lines = levels.where("size = 1").select("start", "at", F.least("line_words", F.lit(min_words)).cast("long").alias("n"))
    lines = lines.withColumn("block", F.col("at") - F.row_number().over(in_doc))  # lines without a gap between them
    block = Window.partitionBy("start", "block")
    upto = F.sum("n").over(block.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.select("*", upto.alias("upto"), F.sum("n").over(block).alias("all"), F.min("at").over(block).alias("first"), F.max("at").over(block).alias("last"))
    lines = lines.withColumn("before", F.col("upto") - F.col("n"))
    # A line counts at most min_words, so the other end of a shortest run lies within twice that many words.
    left = F.max("at").over(block.orderBy("upto").rangeBetween(1 - 2 * min_words, -min_words))
    right = F.min("at").over(block.orderBy("before").rangeBetween(min_words, 2 * min_words - 1))
    ending = F.when(F.col("upto") >= min_words, F.struct(F.coalesce(left + 1, "first").alias("low"), (F.col("at") + 1).alias("high")))
    starting = F.when(F.col("all") - F.col("before") >= min_words, F.struct(F.col("at").alias("low"), F.coalesce(right, F.col("last") + 1).alias("high")))
    runs = lines.select("start", ending.alias("ending"), starting.alias("starting")).select("start", F.explode(F.array("ending", "starting")).alias("run"))
    length = F.col("high") - F.col("low")
    runs = runs.select("start", "run.*").where(length > 1).withColumn("length", length)
    runs = runs.withColumn("size", F.pow(F.lit(2), F.length(F.bin("length")) - 1).cast("long")).withColumn("second", F.col("high") - F.col("size"))
    heads = levels.select("size", F.col("at").alias("low"), F.col("rank").alias("head"))
    tails = levels.select("size", F.col("at").alias("second"), F.col("rank").alias("tail"))
    named = stage(runs.join(heads, ["size", "low"]).join(tails, ["size", "second"]), "short-line-runs")
    names = ["length", "head", "tail"]
    seen = named.groupBy(*names).agg(F.min("low").alias("copy"), F.max("low").alias("latest")).where("copy < latest").drop("latest")
    return named.join(stage(seen, "short-line-copies"), names).where("copy < low").select("start", "low", "high")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` with ``text`` freed of line runs that occurred before, in the same or an earlier document.

    Documents are ordered by ``key``, nulls last, then by a hash of their text.  A run is deleted
    if it has at least ``min_words`` words.  Rows always stay, with an empty text if nothing is
    left.  A null text stays null.  Rows equal in key and text count as one document and get
    the same text.  ``removed`` names a column for the number of deleted lines.
    """
    lines = _numbered_lines(docs, key, text)
    levels = doubled_runs(lines)
    cuts = repeated_runs(levels).where(F.col("words") >= min_words).select("start", "low", "high")
    cuts = stage(cuts.unionByName(repeated_short_lines(levels, min_words)).distinct(), "line-cuts")
    earlier = Window.partitionBy("start").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    gaps = cuts.select("start", "high", F.coalesce(F.max("high").over(earlier), F.col("start")).alias("from"), F.col("low").alias("to"))
    gap = F.when(F.col("to") > F.col("from"), F.struct((F.col("from") - F.col("start")).alias("skip"), (F.col("to") - F.col("from")).alias("n")))
    kept = gaps.groupBy("start").agg(F.sort_array(F.collect_list(gap)).alias("gaps"), (F.max("high") - F.col("start")).alias("rest"))
    firsts = lines.where("pos = 0").select("start", "id1", "id2")
    names = {n: free_name(docs, f"_{n}") for n in ("id1", "id2", "gaps", "rest")}
    edits = stage(kept.join(firsts, "start").select(*(F.col(n).alias(names[n]) for n in names)), "line-edits")

    body = text_of(text)
    first, second = _identity(key, body)
    rows = docs.withColumn(names["id1"], first).withColumn(names["id2"], second).join(edits, [names["id1"], names["id2"]], "left")
    parts, rest = F.split(F.col(text), "\n"), F.col(names["rest"]).cast("int")
    tail = F.slice(parts, rest + 1, F.greatest(F.size(parts) - rest, F.lit(0)))
    left = F.concat(F.flatten(F.transform(names["gaps"], lambda g: F.slice(parts, g["skip"].cast("int") + 1, g["n"].cast("int")))), tail)
    edited = F.when(rest.isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    out = [edited.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != removed]
    if removed:
        out.append(F.when(rest.isNull(), 0).otherwise(F.size(parts) - F.size(left)).cast("long").alias(removed))
    return rows.select(*out)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without line runs seen before, and how many lines each one lost."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"), removed="removed_lines")
