"""Changes of a dimension source between consecutive extracts.

Each business key of each extract is labelled against the extract before it:

* ``new``        present, and in no earlier extract;
* ``returned``   present, absent from the previous extract, seen before it;
* ``changed``    present in both, some tracked value differs (null-safe);
* ``unchanged``  present in both with equal tracked values;
* ``vanished``   present in the previous extract only.

The whole history is one plan. A window partitioned by business key looks
at the key's previous and next extract. A source view has at most one row per
key and extract, so a window partition holds at most one row per extract,
however hot the key. The extract-date table has one row per extract. Numbering
it uses a window without partitions, and it is broadcast to the rows. Its size
is bounded by the number of extracts, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.scd2 import tracked_equal
from starload.specs import DimensionSpec

CHANGES = ("new", "returned", "changed", "unchanged", "vanished")


def extract_changes(rows: DataFrame, dates: DataFrame, spec: DimensionSpec,
                    date_col: str = "extract_date") -> DataFrame:
    """Keys per extract and change; ``(extract_date, change, keys)``.

    ``rows`` holds the source view of every extract (``date_col``, business
    key, tracked columns; one row per key and extract).  ``dates`` lists the
    extracts, including any whose view is empty.  The first extract has
    nothing to compare with and gets no rows; every later one gets all five
    changes, 0 where none apply.
    """
    keys = list(spec.business_key)
    idx = (dates.select(date_col).distinct()
           .select(date_col, F.row_number().over(Window.orderBy(date_col)).alias("_i")))
    keyed = rows.join(F.broadcast(idx), date_col)
    w = Window.partitionBy(*keys).orderBy("_i")
    lagged = keyed.select(
        "_i", *spec.tracked,
        F.lag("_i").over(w).alias("_prev_i"),
        F.lead("_i").over(w).alias("_next_i"),
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in spec.tracked],
    )
    i, prev_i, next_i = F.col("_i"), F.col("_prev_i"), F.col("_next_i")
    same = tracked_equal(spec, {c: F.col(c) for c in spec.tracked}, {c: F.col(f"_p_{c}") for c in spec.tracked})
    label = (F.when(prev_i.isNull(), "new")
             .when(prev_i == i - 1, F.when(same, "unchanged").otherwise("changed"))
             .otherwise("returned"))
    present = lagged.where(i > 1).select("_i", label.alias("change"))
    # A key vanishes at the extract after its last one in a run of presence.
    vanished = lagged.where(next_i.isNull() | (next_i != i + 1)).select(
        (i + 1).alias("_i"), F.lit("vanished").alias("change"))
    counts = present.unionByName(vanished).groupBy("_i", "change").agg(F.count(F.lit(1)).alias("keys"))
    grid = idx.where(F.col("_i") > 1).select(
        "_i", date_col, F.explode(F.array(*[F.lit(c) for c in CHANGES])).alias("change"))
    return grid.join(counts, ["_i", "change"], "left").select(
        date_col, "change", F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"))
