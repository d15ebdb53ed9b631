"""Surrogate keys: assigning them at scale and looking them up.

A global ``row_number`` would send every row to one task, and
``monotonically_increasing_id`` alone depends on partitioning.  Keys are
assigned by range-partitioning on the order columns, numbering rows inside
each sorted partition, materialising that once (range bounds are sampled, so
recomputing could move rows), and adding per-partition offsets.  The offset
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starload.runtime import new_folder, packed, written
from starload.specs import DimensionSpec

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
_MAP_BYTES = 256 << 20  # the largest integer map that every executor is given whole


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str] | tuple[str, ...],
    key_col: str,
    start_after: int = 0,
    scratch: str | None = None,
) -> DataFrame:
    """Number the rows ``start_after + 1 ..`` in ascending ``order_by``, gap-free.

    The order columns must identify a row.  ``scratch`` is a folder in shared
    storage for the numbered rows; a fresh one is used when omitted.
    """
    spark = df.sparkSession
    order_by = list(order_by)
    path = scratch or new_folder(spark, "keys")
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    packed(ranged).parquet(path)
    numbered = spark.read.parquet(path)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(key_col, (F.lit(start_after) + F.col("_off") + F.col("_idx") + 1).cast("bigint"))
        .drop("_pid", "_idx", "_off")
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest surrogate key of a table, 0 when empty."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def key_versions(dim: DataFrame, spec: DimensionSpec, versions: str = "latest") -> DataFrame:
    """Business key to surrogate key pairs for a lookup.

    ``"latest"``: one pair per business key, that of the version with the latest start,
    current or closed (a deleted product keeps its last key).  ``"all"``: every
    version, as a lookup on the business key alone matches.
    """
    cols = [*spec.business_key, spec.surrogate_key]
    if versions == "all":
        return dim.select(*cols)
    if versions == "latest":
        order = F.struct(spec.start_col, spec.surrogate_key)
        newest = dim.groupBy(*spec.business_key).agg(F.max_by(spec.surrogate_key, order).alias(spec.surrogate_key))
        return written(newest, "newest-keys")
    raise ValueError(f"versions must be 'latest' or 'all', not {versions!r}")


def integer_map(df: DataFrame, key: str, value: str, newest: Column) -> DataFrame | None:
    """From each integer ``key`` to the ``value`` of its ``newest`` row, 64 neighbouring keys in a row, about 5 bytes a key.

    Rows can find their value in it where they are, instead of moving to a join.  It is ``None`` if it is too large to give to every
    executor, as its measured size says, or if it has values that are no 32-bit integers.
    """
    if not all(isinstance(df.schema[c].dataType, IntegralType) for c in (key, value)):
        return None
    number = F.col(key).cast("bigint")
    placed = df.where(number.isNotNull()).select(F.shiftright(number, 6).alias("_block"), _place(number).alias("_at"), F.col(value).alias("_value"), newest.alias("_newest"))
    found = placed.repartition("_block").groupBy("_block", "_at").agg(F.max_by("_value", "_newest").alias("_value"))
    blocks = found.groupBy("_block").agg(
        F.bit_or(_bits(1, F.col("_at"))).alias("_keys"),
        F.transform(F.sort_array(F.collect_list(F.struct("_at", "_value"))), lambda x: x["_value"].try_cast("int")).alias("_values"))
    seen, path = Observation(), new_folder(df.sparkSession, "integer-map")
    wrong = F.exists("_values", lambda v: v.isNull())
    packed(blocks.observe(seen, F.count(F.lit(1)).alias("blocks"), F.sum(F.size("_values")).alias("keys"), F.count(F.when(wrong, 1)).alias("wrong"))).parquet(path)
    size = 64 * seen.get["blocks"] + 4 * (seen.get["keys"] or 0)
    return df.sparkSession.read.schema(blocks.schema).parquet(path) if size <= _MAP_BYTES and not seen.get["wrong"] else None


def _place(number: Column) -> Column:
    return number.bitwiseAND(F.lit(63)).cast("int")


def _bits(pattern: int, places: Column) -> Column:
    return F.call_function("shiftleft", F.lit(pattern).cast("bigint"), places)


def add_mapped(df: DataFrame, numbers: DataFrame, on: str, value: str) -> DataFrame:
    """Add ``value`` from an ``integer_map`` for the key in ``on``; null where the map lacks the key."""
    number = F.col(on).cast("bigint")
    known = F.col("_keys").bitwiseAND(_bits(1, _place(number))) != 0
    before = F.bit_count(F.col("_keys").bitwiseAND(F.bitwise_not(_bits(-1, _place(number)))))
    joined = df.withColumn("_block", F.shiftright(number, 6)).join(F.broadcast(numbers), "_block", "left")
    return joined.select(*df.columns, F.when(known, F.get("_values", before)).cast("bigint").alias(value))


def add_value(df: DataFrame, pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Inner join with ``pairs``, one row for each integer ``key``, that replaces ``key`` by ``value``, through an ``integer_map`` where that fits."""
    numbers = integer_map(pairs, key, value, F.lit(1))
    found = df.join(pairs.select(key, value), key) if numbers is None else add_mapped(df, numbers, key, value).where(F.col(value).isNotNull())
    return found.drop(key)


def with_unknown_key(df: DataFrame, dim: DataFrame, spec: DimensionSpec, on: str) -> DataFrame:
    """The rows whose business key in ``on`` no version of the dimension has."""
    key = spec.business_key[0]
    numbers = integer_map(dim, key, spec.surrogate_key, F.col(spec.surrogate_key))
    if numbers is None:
        return df.join(dim.select(F.col(key).alias(on)).distinct(), on, "left_anti")
    return add_mapped(df, numbers, on, spec.surrogate_key).where(F.col(spec.surrogate_key).isNull()).drop(spec.surrogate_key)


def lookup_surrogate_key(
    df: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    on: list[str] | tuple[str, ...],
    versions: str = "latest",
) -> DataFrame:
    """Inner join that adds the surrogate key for the business key columns ``on``.

    Matching is exact equality, so null keys never match and drop out.  The newest keys of integer business keys
    come from an ``integer_map`` where that fits, so ``df`` is not shuffled for them.
    """
    if versions == "latest" and len(on) == 1 and isinstance(df.schema[on[0]].dataType, IntegralType):
        newest = integer_map(dim, spec.business_key[0], spec.surrogate_key, F.struct(spec.start_col, spec.surrogate_key))
        if newest is not None:
            return add_mapped(df, newest, on[0], spec.surrogate_key).where(F.col(spec.surrogate_key).isNotNull())
    pairs = key_versions(dim, spec, versions)
    renamed = pairs.select(
        *[F.col(b).alias(f"_bk{i}") for i, b in enumerate(spec.business_key)], spec.surrogate_key)
    cond: Column | None = None
    for i, c in enumerate(on):
        term = df[c] == renamed[f"_bk{i}"]
        cond = term if cond is None else cond & term
    out = df.join(renamed, cond, "inner")
    return out.drop(*[f"_bk{i}" for i in range(len(spec.business_key))])


def lookup_key_at(df: DataFrame, dim: DataFrame, spec: DimensionSpec, on: str, date_key: str) -> DataFrame:
    """Inner join that adds the surrogate key of the version valid on ``date_key``.

    That is the version with the latest ``StartDate`` on or before the date.  A date before
    the first version takes the first one.  A key's versions, one per extract at most, are
    joined as one row, so lines never multiply.
    """
    version = F.struct("StartDate", spec.surrogate_key)
    histories = dim.groupBy(F.col(spec.business_key[0]).alias("_bk")).agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    joined = df.join(written(histories, "key-histories"), F.col(on) == F.col("_bk"))
    valid = F.try_element_at(F.filter("_versions", lambda v: v["StartDate"] <= F.col(date_key)), F.lit(-1))
    key = F.coalesce(valid[spec.surrogate_key], F.col("_versions")[0][spec.surrogate_key])
    return joined.withColumn(spec.surrogate_key, key).drop("_bk", "_versions")


def positions(df: DataFrame, order_by: list[str], col: str = "position", scratch: str | None = None) -> DataFrame:
    """Row positions 1..n in ``order_by`` order, numbered without a single-task window."""
    return assign_surrogate_keys(df, order_by, col, 0, scratch)
