"""Streaming load of order lines into the fact table as extract files land.

Order lines and order headers arrive as Parquet files in two landing
folders, in any order and grouping.  One Structured Streaming query reads
both (as one union in a shared shape) and handles each micro-batch in
``foreachBatch``:

1. the batch's rows are appended to the landed store under their batch id
   (rewriting that batch id on a replay, so a restart never repeats rows);
2. the orders the batch touches are rebuilt from everything landed for them,
   with the same quarantine and key lookups as the batch fact build;
3. the rebuilt rows of those orders are written as the batch's fact delta.

The fact table is, per order, the delta of the latest batch that touched it.
A line whose header arrives later loads when the header lands; a line whose
key or header gets a conflicting row later is withdrawn at that batch.  The
streaming checkpoint records which batches are done, so stopping and
restarting neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, LongType

from starload.plans import star
from starload.runtime import is_missing_path
from starload.sources.schemas import SOURCE_SCHEMAS

LINE, HEADER = "line", "header"


def landed_schema() -> StructType:
    """One shape for landed lines and headers: ``kind`` plus both tables' columns."""
    fields = [StructField("kind", StringType())]
    seen = {"kind"}
    for table in ("order_details", "order_headers"):
        for f in SOURCE_SCHEMAS[table].fields:
            if f.name not in seen:
                fields.append(f)
                seen.add(f.name)
    return StructType(fields)


def _as_landed(df: DataFrame, kind: str) -> DataFrame:
    schema = landed_schema()
    have = set(df.columns)
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields if f.name != "kind"])


class FactStream:
    """Load order lines into FactOrders per micro-batch against static dimensions."""

    def __init__(self, spark: SparkSession, root: str, dim_products: DataFrame, dim_customers: DataFrame,
                 dim_dates: DataFrame, extract_date: dt.date):
        self.spark, self.root = spark, root.rstrip("/")
        self.dims = (dim_products, dim_customers, dim_dates)
        self.extract_date = extract_date

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(landed_schema().add(StructField("batch_id", LongType()))).parquet(
            f"{self.root}/landed")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/landed/batch_id={batch_id}")
        touched = self.spark.read.parquet(f"{self.root}/landed/batch_id={batch_id}").select("order_id").distinct()
        landed = self._landed().join(touched, "order_id", "left_semi")
        d = F.lit(self.extract_date).alias("extract_date")
        sources = {
            "order_details": landed.where(F.col("kind") == LINE).select(
                d, *[c.name for c in SOURCE_SCHEMAS["order_details"].fields if c.name != "extract_date"]),
            "order_headers": landed.where(F.col("kind") == HEADER).select(
                d, *[c.name for c in SOURCE_SCHEMAS["order_headers"].fields if c.name != "extract_date"]),
        }
        snap = star.Snapshot(sources, self.extract_date)
        facts = star.fact_orders_source(snap, *self.dims)
        facts.write.mode("overwrite").parquet(f"{self.root}/facts/batch_id={batch_id}")
        touched.write.mode("overwrite").parquet(f"{self.root}/touched/batch_id={batch_id}")
        quarantined = star.quarantined_lines(snap)
        quarantined.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")

    def run(self, details_dir: str, headers_dir: str, checkpoint: str, max_files_per_trigger: int = 1000) -> None:
        """Consume every file landed so far, then stop (an available-now trigger)."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        details = reader.schema(SOURCE_SCHEMAS["order_details"]).parquet(details_dir)
        headers = reader.schema(SOURCE_SCHEMAS["order_headers"]).parquet(headers_dir)
        both = _as_landed(details.drop("extract_date"), LINE).unionByName(
            _as_landed(headers.drop("extract_date"), HEADER))
        query = (both.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def facts(self) -> DataFrame:
        """FactOrders now: per order, the rows of the latest batch that touched it."""
        try:
            touched = self.spark.read.parquet(f"{self.root}/touched")
        except AnalysisException as err:
            if not is_missing_path(err):  # nothing landed yet is the only reason for an empty table
                raise
            return self.spark.createDataFrame([], star.FACT_ORDERS_SCHEMA)
        latest = touched.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
        deltas = self.spark.read.schema(
            StructType(star.FACT_ORDERS_SCHEMA.fields + [StructField("batch_id", LongType())])
        ).parquet(f"{self.root}/facts")
        keep = latest.select(F.col("order_id").alias("OrderID"), "batch_id")
        return deltas.join(keep, ["OrderID", "batch_id"], "left_semi").select(*star.FACT_COLUMNS)
