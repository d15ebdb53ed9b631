"""Integrity checks: foreign keys of a fact table and type-2 history laws."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starload.operators.scd2 import filter_current, tracked_equal
from starload.specs import DimensionSpec, FlagConvention, ForeignKey


def key_blocks(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of an integer key, 64 neighbouring ones in a row: ``_block``, and ``_keys`` with a bit for each."""
    key = F.col(column).cast("bigint")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(F.lit(63)).cast("int"))
    return df.where(key.isNotNull()).groupBy(F.shiftright(key, 6).alias("_block")).agg(F.bit_or(bit).alias("_keys"))


def _with_orphans(child: DataFrame, parents: dict[str, DataFrame], fks: list[ForeignKey]) -> set[str]:
    """Names of the constraints with orphans, and of those whose keys are no integers."""
    integers = lambda fk: all(isinstance(df.schema[c].dataType, IntegralType) for df, c in (
        (child, fk.child_column), (parents[fk.parent_table], fk.parent_column)))
    found, lost = {fk.name for fk in fks if not integers(fk)}, []
    for fk in fks:
        if fk.name not in found:
            known = key_blocks(parents[fk.parent_table], fk.parent_column).withColumnRenamed("_keys", "_known")
            unknown = F.col("_keys").bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0).cast("bigint")))) != 0
            lost.append(key_blocks(child, fk.child_column).join(known, "_block", "left").where(unknown).select(F.lit(fk.name).alias("name")))
    return found | ({r.name for r in reduce(DataFrame.unionByName, lost).distinct().collect()} if lost else set())


def validate_foreign_keys(child: DataFrame, parents: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    """Per constraint: child rows whose non-null key has no parent, and null keys.

    A null key passes, as a foreign-key constraint lets it.  Sets of keys are compared first, which moves little data.  Only where
    a key has no parent are child rows counted, per key before they are joined, so a hot key is one row.  Columns:
    ``constraint_name, orphan_rows, null_rows, passed``.
    """
    reports, broken = [], _with_orphans(child, parents, fks)
    for fk in fks:
        if fk.name in broken:
            used = child.groupBy(F.col(fk.child_column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
            known = parents[fk.parent_table].select(F.col(fk.parent_column).alias("_key"), F.lit(True).alias("_known"))
            rows = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")
            orphans = F.col("_key").isNotNull() & F.col("_known").isNull()
            found = used.join(known, "_key", "left").agg(rows(orphans).alias("orphan_rows"), rows(F.col("_key").isNull()).alias("null_rows"))
        else:
            found = child.agg(F.lit(0).cast("bigint").alias("orphan_rows"), F.count(F.when(F.col(fk.child_column).isNull(), 1)).alias("null_rows"))
        reports.append(found.select(F.lit(fk.name).alias("constraint_name"), "orphan_rows", "null_rows", (F.col("orphan_rows") == 0).alias("passed")))
    return reduce(DataFrame.unionByName, reports)


def overlapping_pairs(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per business key, the number of row pairs whose validity intervals overlap.

    Intervals are half-open ``[StartDate, EndDate)``, a null end open; empty
    intervals overlap nothing.  A sweep over start and end events counts,
    at each start, the intervals already open, so no pairs are built.  The
    window groups one key's versions: at most one per load run.
    """
    keys = list(spec.business_key)
    s, e = F.col(spec.start_col), F.col(spec.end_col)
    valid = dim.where(s.isNotNull() & (e.isNull() | (e > s)))
    starts = valid.select(*keys, s.alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_delta"))
    ends = valid.where(e.isNotNull()).select(*keys, e.alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta"))
    events = starts.unionByName(ends)
    w = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("_delta").over(w), F.lit(0))
    return (events.withColumn("_open", open_before).where(F.col("_kind") == 1)
            .groupBy(*keys).agg(F.sum("_open").alias("pairs")))


def dimension_checks(
    dim: DataFrame,
    spec: DimensionSpec,
    conv: FlagConvention,
    source: DataFrame | None = None,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """History laws of a type-2 dimension as ``check_name, violations``.

    multiple_current: business keys with two or more current rows;
    overlap: pairs of rows of one key with overlapping validity;
    duplicate_key: surrogate keys on two or more rows;
    current_mismatch: current rows that disagree with ``source`` (a different
    value, or a key gone from it), not counting ``rejected`` keys.
    """
    keys = list(spec.business_key)
    cur = filter_current(dim, spec, conv)
    multiple = (cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .agg(F.count(F.lit(1)).alias("v")).select(F.lit("multiple_current").alias("check_name"), "v"))
    overlap = overlapping_pairs(dim, spec).agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("v")).select(
        F.lit("overlap").alias("check_name"), "v")
    dup = (dim.groupBy(spec.surrogate_key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
           .agg(F.count(F.lit(1)).alias("v")).select(F.lit("duplicate_key").alias("check_name"), "v"))
    parts = [multiple, overlap, dup]
    if source is not None:
        src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in spec.tracked], F.lit(True).alias("_in_s"))
        j = cur.join(src, keys, "left")
        if rejected is not None:
            j = j.join(rejected.select(*keys), keys, "left_anti")
        same = tracked_equal(spec, {c: F.col(c) for c in spec.tracked}, {c: F.col(f"_s_{c}") for c in spec.tracked})
        bad = F.col("_in_s").isNull() | ~same
        parts.append(j.agg(F.count(F.when(bad, 1)).alias("v")).select(F.lit("current_mismatch").alias("check_name"), "v"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check_name", F.col("v").cast("bigint").alias("violations"))
