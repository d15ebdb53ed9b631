"""Reading landed extracts and setting aside rows that cannot be loaded.

Every source table holds full copies of its operational table, one per
``extract_date``.  Rows are not cleaned: exact copies, null business keys and
keys with two or more different rows occur.  Copies count once; null and
conflicting keys are rejected and reported, never silently merged.

Key profiling pre-aggregates exact copies before it shuffles by business key,
so a row repeated millions of times, or a key carrying a third of a table,
is collapsed map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.runtime import packed, written
from starload.sources.schemas import BUSINESS_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES

COPIES = "_copies"
VARIANTS = "_variants"
ROWS = "_rows"


class SchemaMismatchError(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def check_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Fail unless every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name} {f.dataType.simpleString()}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_declared(spark: SparkSession, path: str, declared: StructType, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema after checking the files' own."""
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """``scan_source``: a whole landed source table with its declared schema."""
    return read_declared(spark, table_path(source_dir, table), SOURCE_SCHEMAS[table], table)


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_dir, t) for t in SOURCE_TABLES}


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def at_extract(df: DataFrame, extract_date: str | dt.date) -> DataFrame:
    """The rows of one extract, without ``extract_date``; repeats and nulls kept.

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col("extract_date") == F.lit(as_date(extract_date))).drop("extract_date")


def extract_dates(df: DataFrame) -> list[dt.date]:
    """The extract dates present in a source table, ascending."""
    return sorted(r[0] for r in df.select("extract_date").distinct().collect() if r[0] is not None)


def any_null(cols: list[str] | tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def copies(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity in ``_copies``.

    A hash aggregate with a map-side partial step: copies collapse before the
    shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def key_profile(df: DataFrame, keys: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``by`` + business key: variants, rows, and the row's values.

    ``_variants`` is the number of distinct rows of the key and ``_rows`` the
    number of rows, copies included.  When ``_variants`` is 1 the other
    columns hold that single row; otherwise they hold one of its variants.
    Null keys group like any value; callers separate them.
    """
    dedup = copies(df)
    rest = [c for c in df.columns if c not in keys and c not in by]
    return dedup.groupBy(*by, *keys).agg(
        F.count(F.lit(1)).alias(VARIANTS),
        F.sum(COPIES).alias(ROWS),
        *[F.first(c).alias(c) for c in rest],
    )


def stored_key_profile(df: DataFrame, keys: tuple[str, ...], path: str) -> DataFrame:
    """``key_profile`` that shuffles business keys instead of whole rows, for tables that are read many times.

    Keys with several rows, and null ones, are profiled below ``path``.  Every other row is its own profile and
    stays where it is in ``df``.  The stored part is small where keys seldom repeat, so joins can broadcast it.
    """
    spark, null_key = df.sparkSession, any_null(keys)
    rows = df.where(~null_key)
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS)).where(F.col(ROWS) > 1).select(*keys)
    packed(repeated).parquet(f"{path}/repeated_keys")
    repeated = spark.read.schema(repeated.schema).parquet(f"{path}/repeated_keys")
    several = key_profile(rows.join(repeated, list(keys), "left_semi").unionByName(df.where(null_key)), keys)
    packed(several).parquet(f"{path}/profile")
    several = spark.read.schema(several.schema).parquet(f"{path}/profile")
    single = rows.join(repeated, list(keys), "left_anti").withColumns({c: F.lit(1).cast("bigint") for c in (VARIANTS, ROWS)})
    return single.unionByName(several)


def loadable_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct rows whose business key is non-null and carries one distinct row."""
    prof = key_profile(df.where(~any_null(keys)), keys)
    return prof.where(F.col(VARIANTS) == 1).select(*df.columns)


def loadable_rows_by_extract(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``loadable_rows`` of every extract at once, ``extract_date`` kept."""
    prof = key_profile(df.where(~any_null(keys)), keys, by=("extract_date",))
    return prof.where(F.col(VARIANTS) == 1).select(*df.columns)


def rejected_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Non-null business keys with two or more distinct rows."""
    prof = key_profile(df.where(~any_null(keys)), keys)
    return prof.where(F.col(VARIANTS) > 1).select(*keys)


def key_text(keys: tuple[str, ...]) -> Column:
    """A business key as text; composite keys joined with '/', e.g. '12/7'."""
    parts = [F.col(k).cast("string") for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("/", *parts)


def quarantine_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Rejected keys per table and extract, with reason and row count.

    Reason ``conflicting_key`` for a non-null key with two or more distinct
    rows (``business_key`` its text); ``null_key`` once per table and extract
    with null-key rows (``business_key`` null).  ``rows`` counts copies.
    """
    parts = []
    for table, df in sources.items():
        keys = BUSINESS_KEYS[table]
        prof = key_profile(df, keys, by=("extract_date",))
        null_key = any_null(keys)
        tagged = prof.select(
            F.lit(table).alias("table_name"),
            "extract_date",
            F.when(null_key, F.lit(None).cast("string")).otherwise(key_text(keys)).alias("business_key"),
            F.when(null_key, F.lit("null_key")).when(F.col(VARIANTS) > 1, F.lit("conflicting_key")).alias("reason"),
            F.col(ROWS).alias("rows"),
        ).where(F.col("reason").isNotNull())
        parts.append(
            tagged.groupBy("table_name", "extract_date", "business_key", "reason")
            .agg(F.sum("rows").cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def quarantined_rows(df: DataFrame, table: str) -> DataFrame:
    """The rejected rows of a source table, unchanged, copies included, with their reason."""
    keys = BUSINESS_KEYS[table]
    nulls = df.where(any_null(keys)).withColumn("reason", F.lit("null_key"))
    conflicting = (
        rejected_keys_by_extract(df, keys)
        .join(df.where(~any_null(keys)), ["extract_date", *keys], "inner")
        .select(*df.columns)
        .withColumn("reason", F.lit("conflicting_key"))
    )
    return nulls.unionByName(conflicting)


def rejected_keys_by_extract(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    prof = key_profile(df.where(~any_null(keys)), keys, by=("extract_date",))
    return prof.where(F.col(VARIANTS) > 1).select("extract_date", *keys)


def count_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows per source table and extract, copies and rows with nulls included."""
    parts = [
        df.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "extract_date", "rows")
        for t, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows per extract whose non-null reference finds no parent in that extract."""
    cats = sources["category_extracts"].select("extract_date", "category_id")
    custs = sources["customer_extracts"].select("extract_date", "customer_id")
    hdrs = written(sources["order_headers"].select("extract_date", "order_id").distinct(), "order-ids")
    prods = written(sources["product_extracts"].select("extract_date", "product_id").distinct(), "product-ids")

    def count_missing(child: DataFrame, parent: DataFrame, col: str) -> DataFrame:
        return (child.where(F.col(col).isNotNull()).join(parent, ["extract_date", col], "left_anti")
                .groupBy("extract_date").agg(F.count(F.lit(1)).alias("orphan_rows")))

    details = (
        sources["order_details"].select("extract_date", "order_id", "product_id")
        .join(hdrs.withColumn("_h", F.lit(True)), ["extract_date", "order_id"], "left")
        .join(prods.withColumn("_p", F.lit(True)), ["extract_date", "product_id"], "left")
        .where(F.col("_h").isNull() | (F.col("product_id").isNotNull() & F.col("_p").isNull()))
        .groupBy("extract_date").agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    return {
        "product_extracts": count_missing(sources["product_extracts"], cats, "category_id"),
        "order_headers": count_missing(sources["order_headers"], custs, "customer_id"),
        "order_details": details,
    }


def ingest_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per table and extract: rows, distinct rows, null keys, conflicting keys, orphans."""
    orphans = _orphans(sources)
    parts = []
    for table, df in sources.items():
        keys = BUSINESS_KEYS[table]
        prof = key_profile(df, keys, by=("extract_date",))
        null_key = any_null(keys)
        stats = prof.groupBy("extract_date").agg(
            F.sum(ROWS).cast("bigint").alias("rows"),
            F.sum(VARIANTS).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.sum(F.when(null_key, F.col(ROWS))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count(F.when(~null_key & (F.col(VARIANTS) > 1), F.lit(1))).cast("bigint").alias("conflicting_keys"),
        )
        if table in orphans:
            stats = stats.join(orphans[table], "extract_date", "left")
        else:
            stats = stats.withColumn("orphan_rows", F.lit(0))
        parts.append(stats.select(
            F.lit(table).alias("table_name"), "extract_date", "rows", "distinct_rows", "null_keys",
            "conflicting_keys", F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows")))
    return reduce(DataFrame.unionByName, parts)
