"""Streaming type-2 sync of the product and customer dimensions.

Extract files of products and customers land in folders; each micro-batch
syncs the rows it carries, one extract date at a time in ascending order.
A micro-batch is not a full snapshot, so keys absent from it are not
closed (the vanished-key step of a batch sync is switched off); new,
changed and returning keys are versioned as in the batch sync.  Each
batch publishes the next dimension version per extract, under the batch's number;
a batch that runs again after a restart skips the extracts already published.
An extract older than one that an earlier batch has applied would rewrite history, so
it raises ``LateExtractError`` and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import key_of_date
from starload.plans import star
from starload.plans.loads import IncrementalOptions, _Run, sync_dimension
from starload.sources.extracts import extract_dates
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.warehouse import Warehouse


class LateExtractError(ValueError):
    """An extract landed after a later one had been applied."""


class DimensionStream:
    """Sync DimProducts and DimCustomers from landing extract files, per micro-batch."""

    def __init__(self, wh: Warehouse, categories: DataFrame, options: IncrementalOptions = IncrementalOptions()):
        self.wh, self.categories, self.options = wh, categories, options

    def _sync(self, table: str, which: str, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for d in extract_dates(batch):
                label = f"stream-{which}-{batch_id}-{d.isoformat()}"
                if self.wh.has_published(label):
                    continue
                later = [a for a in self.wh.applied_extracts(which) if a > d]
                if later:
                    raise LateExtractError(f"{table} of {d}: {which} already holds the extract of {later[-1]}")
                sources = {table: batch.where(F.col("extract_date") == F.lit(d)),
                           "category_extracts": self.categories}
                run = _Run(self.wh, label, d)
                sync_dimension(run, star.Snapshot(sources, d), which, self.options, key_of_date(d),
                               close_absent=False)
                run.publish([which])
        finally:
            batch.unpersist()

    def run(self, products_dir: str, customers_dir: str, checkpoint: str) -> None:
        """Consume every landed file, then stop (available-now triggers)."""
        for table, which, folder in (("product_extracts", "DimProducts", products_dir),
                                     ("customer_extracts", "DimCustomers", customers_dir)):
            stream = self.wh.spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(folder)
            query = (stream.writeStream
                     .foreachBatch(lambda df, batch_id, t=table, w=which: self._sync(t, w, df, batch_id))
                     .option("checkpointLocation", f"{checkpoint}/{which}")
                     .trigger(availableNow=True).start())
            query.awaitTermination()

    def versions(self) -> DataFrame:
        """Both dimensions in one shape: dimension, keys as text, validity and flag."""
        parts = []
        for name, which, spec in (("products", "DimProducts", star.PRODUCTS),
                                  ("customers", "DimCustomers", star.CUSTOMERS)):
            dim = self.wh.read(which)
            parts.append(dim.select(
                F.lit(name).alias("dimension"),
                F.col(spec.surrogate_key).alias("surrogate_key"),
                F.col(spec.business_key[0]).cast("string").alias("business_key"),
                "StartDate", "EndDate", "IsCurrent"))
        return parts[0].unionByName(parts[1])

