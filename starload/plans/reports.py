"""Reports on the loaded star, and a comparison of two warehouses, for people who decide on their numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import fill_dim_dates
from starload.operators.keys import add_value
from starload.operators.merge import DELETE, INSERT, UNCHANGED, row_changes
from starload.plans.loads import FullReload, replay_dimension, replay_loads, require_success
from starload.plans.star import Snapshot, fact_orders_source
from starload.runtime import written
from starload.sources.extracts import as_date, read_sources
from starload.sources.warehouse import Warehouse
from starload.specs import FLUSH_FILL

LAST_EXTRACT = "2000-07-01"

SOLD_AND_CURRENT_CATEGORY = """
WITH newest AS (
    SELECT ProductID, max_by(ProductCategoryID, struct(StartDate, ProductKey)) AS current_category
    FROM {products} GROUP BY ProductID
)
SELECT d.YearKey, p.ProductCategoryID AS sold_category, n.current_category,
       count(*) AS order_lines,
       sum(CAST(f.ActualOrderQuantity AS bigint)) AS quantity,
       CAST(sum(f.ActualOrderUnitPrice * f.ActualOrderQuantity) AS decimal(31, 2)) AS sales
FROM {facts} f
JOIN {dates} d ON d.DateKey = f.OrderDateKey
JOIN {products} p ON p.ProductKey = f.ProductKey
JOIN newest n ON n.ProductID = p.ProductID
GROUP BY d.YearKey, p.ProductCategoryID, n.current_category
"""

RETENTION = """
WITH bought AS (
    SELECT f.Customer, d.QuarterKey AS order_quarter, count(DISTINCT f.OrderID) AS orders,
           sum(f.ActualOrderUnitPrice * f.ActualOrderQuantity) AS sales
    FROM {facts} f
    JOIN {dates} d ON d.DateKey = f.OrderDateKey
    GROUP BY f.Customer, d.QuarterKey
), first AS (
    SELECT Customer, min(order_quarter) AS first_quarter FROM bought GROUP BY Customer
), cohorts AS (
    SELECT first_quarter, count(*) AS cohort_customers FROM first GROUP BY first_quarter
)
SELECT first_quarter, order_quarter, any_value(cohort_customers) AS cohort_customers,
       count(*) AS active_customers, sum(orders) AS orders, CAST(sum(sales) AS decimal(31, 2)) AS sales
FROM bought JOIN first USING (Customer) JOIN cohorts USING (first_quarter)
GROUP BY first_quarter, order_quarter
"""


def sales_by_sold_and_current_category(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Yearly sales by the category a product had when it was sold and the one it has now.

    Facts are keyed to the product version valid on the order's date.  A product that has left the source counts
    under its last category.
    """
    sources, wh = read_sources(spark, source_dir), Warehouse.create(spark)
    products, customers = [replay_dimension(wh, sources, t, extract_date) for t in ("DimProducts", "DimCustomers")]
    dates, snap = fill_dim_dates(spark), Snapshot(sources, as_date(extract_date), f"{wh.root}/profiles")
    facts = fact_orders_source(snap, products, customers, dates, "order_date")
    return spark.sql(SOLD_AND_CURRENT_CATEGORY, facts=facts, dates=dates, products=products)


def customer_retention_by_quarter(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Per quarter of first order, how many of its customers order in each later quarter, and for how much.

    A customer is one however many versions its dimension rows have.
    """
    wh = Warehouse.create(spark)
    replay_loads(wh, read_sources(spark, source_dir), extract_date)
    return spark.sql(RETENTION, facts=facts_by_customer(wh), dates=wh.read("DimDates"))


def facts_by_customer(wh: Warehouse) -> DataFrame:
    """Facts with ``Customer``, one number for all versions of a customer, in place of the version's key."""
    versions = wh.read("DimCustomers").select("CustomerID", "CustomerKey")
    return add_value(wh.read("FactOrders"), _numbered(versions, versions), "CustomerKey", "Customer")


def _numbered(versions: DataFrame, numbers: DataFrame) -> DataFrame:
    """Customer versions with ``Customer``, the smallest ``CustomerKey`` that ``numbers`` has for their id."""
    return versions.join(numbers.groupBy("CustomerID").agg(F.min("CustomerKey").alias("Customer")), "CustomerID")


def _by_business_key(wh: Warehouse, customers: DataFrame) -> DataFrame:
    """Facts by ``ProductID`` and the ``Customer`` numbers of ``customers``: one row for each (OrderID, ProductID)."""
    facts = add_value(wh.read("FactOrders"), wh.read("DimProducts"), "ProductKey", "ProductID")
    return add_value(facts, customers, "CustomerKey", "Customer")


def compare_warehouses(reloaded: Warehouse, incremental: Warehouse) -> DataFrame:
    """Fact lines that differ between a reloaded and an incrementally loaded warehouse, by business key.

    ``difference`` is ``only_reload``, ``only_incremental`` or ``changed``.  ``product_in_reload`` and
    ``customer_in_reload`` give the usual cause: the reload only has members of its one extract, the incremental
    dimensions keep those that a later extract drops or rejects.
    """
    versions = [wh.read("DimCustomers").select("CustomerID", "CustomerKey") for wh in (reloaded, incremental)]
    # Keys of the two warehouses overlap, so those of the second count as negative in the numbers that both sides share.
    numbers = versions[0].unionByName(versions[1].withColumn("CustomerKey", -F.col("CustomerKey")))
    customers = [written(_numbered(v, numbers), "customer-numbers") for v in versions]
    pairs = _differences(*[_by_business_key(wh, c) for wh, c in zip((reloaded, incremental), customers)])
    known = lambda rows, key, name: rows.select(key).distinct().withColumn(name, F.lit(True))
    found = pairs.join(known(reloaded.read("DimProducts"), "ProductID", "_product"), "ProductID", "left").join(
        known(customers[0], "Customer", "_customer"), "Customer", "left")
    return found.select("OrderID", "ProductID", "difference", F.col("_product").isNotNull().alias("product_in_reload"),
                        F.col("_customer").isNotNull().alias("customer_in_reload"))


def _differences(reloaded: DataFrame, incremental: DataFrame) -> DataFrame:
    """Keys that are not the same on both sides, with the incremental side's customer where it has one."""
    pairs = row_changes(reloaded, incremental, ["OrderID", "ProductID"]).where(F.col("action") != UNCHANGED)
    kind = F.when(F.col("action") == DELETE, "only_reload").when(F.col("action") == INSERT, "only_incremental").otherwise("changed")
    customer = F.when(F.col("action") == DELETE, F.col("CustomerBefore")).otherwise(F.col("CustomerAfter"))
    return pairs.select("OrderID", "ProductID", kind.alias("difference"), customer.alias("Customer"))


def compare_reload_with_incremental(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """What changes for the facts when a warehouse is reloaded from one extract instead of kept up to date."""
    sources = read_sources(spark, source_dir)
    reloaded, incremental = Warehouse.create(spark, FLUSH_FILL.flag_type), Warehouse.create(spark)
    load = FullReload(reloaded, sources, extract_date)
    load.execute()
    require_success(load.results)
    replay_loads(incremental, sources, extract_date)
    return compare_warehouses(reloaded, incremental)
