"""Three-way merge of a source table into a target table.

Parquet tables cannot be merged in place, so a merge is one full outer join
of target and source on the match keys with presence markers.  Every key
gets an ``action``:

* ``insert``    only in the source;
* ``delete``    only in the target;
* ``update``    in both, some other column differs (null-safe, so a value
                replaced by null is an update and the null is written);
* ``unchanged`` in both, all columns equal.

The next target is every non-deleted row with the source's values.  When the
match keys do not identify a source row, several source rows could match one
target row; ``merge_conflicts`` finds those keys and ``merge_actions``
refuses to run on them, leaving the target as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE, UNCHANGED = "insert", "update", "delete", "unchanged"


class MergeConflictError(RuntimeError):
    """Several source rows match one target row."""


def _value_columns(target: DataFrame, on: list[str]) -> list[str]:
    return [c for c in target.columns if c not in on]


def merge_conflicts(target: DataFrame, source: DataFrame, on: list[str]) -> DataFrame:
    """Keys with a target row and two or more source rows, with ``source_rows``.

    A key without a target row is no conflict, however many source rows it has.
    """
    counts = source.groupBy(*on).agg(F.count(F.lit(1)).alias("source_rows")).where(F.col("source_rows") > 1)
    return counts.join(target.select(*on).distinct(), on, "left_semi")


def merge_actions(target: DataFrame, source: DataFrame, on: list[str], check_conflicts: bool = True) -> DataFrame:
    """One row per matched pair or unmatched key, with the values that result and ``action``.

    Columns: ``on``, the other target columns (source values, or target
    values for deletes) and ``action``.  Raises ``MergeConflictError`` when
    ``check_conflicts`` finds a target row matched by several source rows.
    """
    if check_conflicts and not merge_conflicts(target, source, on).isEmpty():
        raise MergeConflictError(f"several source rows match one target row on {on}")
    values = _value_columns(target, on)
    t = target.select(*on, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_t"))
    s = source.select(*on, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_in_s"))
    j = t.join(s, on, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}")) for c in values], F.lit(True))
    action = (F.when(~in_t, F.lit(INSERT)).when(~in_s, F.lit(DELETE))
              .when(same, F.lit(UNCHANGED)).otherwise(F.lit(UPDATE)))
    j = j.withColumn("action", action)
    is_delete = F.col("action") == DELETE
    cols: list[Column] = [F.col(c) for c in on]
    cols += [F.when(is_delete, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in values]
    return j.select(*cols, "action")


def row_changes(target: DataFrame | None, source: DataFrame, on: list[str]) -> DataFrame:
    """One row per key, with its ``action`` and every other column before and after the merge.

    Columns: ``on``, ``action``, then ``<column>Before`` and ``<column>After``.  A row without a
    counterpart has nulls on the missing side.  ``on`` must identify a row on either side and hold no nulls.  Without a target
    (``None``), every row is an insert and nothing is joined.
    """
    values = [c for c in source.columns if c not in on]
    if target is None:
        sides = [F.lit(None).cast(source.schema[c].dataType).alias(f"{c}Before") for c in values]
        pairs = [x for c, before in zip(values, sides) for x in (before, F.col(c).alias(f"{c}After"))]
        return source.select(*on, F.lit(INSERT).alias("action"), *pairs)
    # A side that already lies by the first key column, such as the result of a join on it, is not shuffled again.
    side = lambda df, new: df.select(*on, *values, F.lit(new).alias("_new")).repartition(on[0])
    both = side(target, False).unionByName(side(source, True))
    of = lambda column, new: F.max(F.when(F.col("_new") == new, column))
    found = both.groupBy(*on).agg(
        of(F.lit(True), False).alias("_in_t"), of(F.lit(True), True).alias("_in_s"),
        *[of(F.col(c), new).alias(f"{c}{side}") for c in values for side, new in (("Before", False), ("After", True))])
    same = reduce(lambda a, b: a & b, [F.col(f"{c}Before").eqNullSafe(F.col(f"{c}After")) for c in values], F.lit(True))
    action = (F.when(F.col("_in_t").isNull(), F.lit(INSERT)).when(F.col("_in_s").isNull(), F.lit(DELETE))
              .when(same, F.lit(UNCHANGED)).otherwise(F.lit(UPDATE)))
    return found.select(*on, action.alias("action"), *[f"{c}{side}" for c in values for side in ("Before", "After")])


def apply_changes(target: DataFrame, changes: DataFrame, on: list[str], part: str, part_of: Callable[[str], Column]) -> DataFrame:
    """The table after ``row_changes`` without its unchanged rows: old rows it doesn't name, and its values afterwards.

    ``part_of(side)`` is the part of the table to which a row belongs, with ``side`` as the suffix of its column names.
    Rows come with that column ``part`` and in order of parts and keys, so old rows and changes are shuffled
    once, also for a table that is written part by part.
    """
    values = [c for c in target.columns if c not in on]
    kept, gone, new = range(3)
    rows = lambda df, side, rank: df.select(part_of(side).alias(part), *on, *[F.col(f"{c}{side}").alias(c) for c in values], F.lit(rank).alias("_rank"))
    # A row that stays in its part is replaced there by its new values alone.
    leaves = (F.col("action") == DELETE) | ((F.col("action") == UPDATE) & ~part_of("Before").eqNullSafe(part_of("After")))
    left = changes.where(leaves).select(part_of("Before").alias(part), *on, F.lit(gone).alias("_rank"))
    ranked = (rows(target, "", kept).unionByName(left, allowMissingColumns=True)
              .unionByName(rows(changes.where(F.col("action") != DELETE), "After", new)))
    last = ranked.repartitionByRange(part, *on).groupBy(part, *on).agg(
        F.max("_rank").alias("_last"), *[F.max_by(c, "_rank").alias(c) for c in values])
    return last.where(F.col("_last") != gone).select(*target.columns, part).sortWithinPartitions(part, *on)


def rows_changed(before: DataFrame, after: DataFrame) -> int:
    """How many rows only one of two tables has, copies counted: both ``exceptAll`` differences with one shuffle."""
    both = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    surplus = both.repartitionByRange(*before.columns).groupBy(*before.columns).agg(F.abs(F.sum("_n")).alias("n"))
    return int(surplus.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def merged_table(actions: DataFrame, columns: list[str]) -> DataFrame:
    """The target after the merge: every row not deleted."""
    return actions.where(F.col("action") != DELETE).select(*columns)


def merge_insert(target: DataFrame, source: DataFrame, on: list[str]) -> DataFrame:
    """Source rows whose key has no target row (the insert branch)."""
    return source.join(target.select(*on).distinct(), on, "left_anti")


def merge_delete(target: DataFrame, source: DataFrame, on: list[str]) -> DataFrame:
    """Target rows whose key no longer comes from the source (the delete branch)."""
    return target.join(source.select(*on).distinct(), on, "left_anti")


def merge_update(target: DataFrame, source: DataFrame, on: list[str]) -> DataFrame:
    """Matched keys with the source's values and ``changed`` (null-safe difference)."""
    values = _value_columns(target, on)
    t = target.select(*on, *[F.col(c).alias(f"_t_{c}") for c in values])
    j = source.join(t, on, "inner")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in values], F.lit(True))
    return j.select(*source.columns, (~same).alias("changed"))
