"""The incremental load as a scheduler starts it: sources by catalog name, today as run date.

The operational tables are named as in the order database and hold its state now, so they have no extract
date of their own; the run date stands in for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import run_date
from starload.functions.columns import key_of_date
from starload.plans.loads import IncrementalLoad, IncrementalOptions, require_success
from starload.sources.extracts import check_schema
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.warehouse import Warehouse

# The landed table that each table of the order database corresponds to.
CATALOG_TABLES = {
    "Categories": "category_extracts",
    "Products": "product_extracts",
    "Customers": "customer_extracts",
    "Orders": "order_headers",
    "OrderDetails": "order_details",
}


def read_catalog_sources(spark: SparkSession, as_of: dt.date, database: str | None = None) -> dict[str, DataFrame]:
    """The five source tables by name, as the extract of one date.  A missing table or column raises."""
    sources = {}
    for name, table in CATALOG_TABLES.items():
        rows = spark.table(f"{database}.{name}" if database else name).withColumn("extract_date", F.lit(as_of))
        check_schema(rows.schema, SOURCE_SCHEMAS[table], name)
        sources[table] = rows.select(*SOURCE_SCHEMAS[table].names)
    return sources


def daily_load(wh: Warehouse, date: str | dt.date | None = None, database: str | None = None,
               options: IncrementalOptions = IncrementalOptions(), view_prefix: str = "") -> DataFrame:
    """Bring a warehouse in step with the order database's tables as they are now.

    The run date is today unless given; it is read once, so a run across midnight keeps one date.  Afterwards the
    loaded tables are session views: ``DimProducts``, ``DimCustomers``, ``DimDates`` and ``FactOrders``.
    Returns a row per table: ``rows``, and for dimensions the versions ``opened`` and ``closed`` today.
    A source that cannot be read, or a failed step, raises and leaves the warehouse as it was.
    """
    spark = wh.spark
    day = run_date(spark, date)
    load = IncrementalLoad(wh, read_catalog_sources(spark, day, database), day, options=options)
    load.execute()
    require_success(load.results)
    wh.create_views(view_prefix)
    key, parts = key_of_date(day), []
    for table in wh.schemas:
        rows = wh.read(table)
        on_day = lambda c: F.count(F.when(F.col(c) == key, 1)) if c in rows.columns else F.lit(None).cast("bigint")
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows"), on_day("StartDate").alias("opened"), on_day("EndDate").alias("closed"))
                     .select(F.lit(table).alias("table_name"), "rows", "opened", "closed"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
