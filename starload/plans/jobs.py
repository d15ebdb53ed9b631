"""Ready-to-run jobs over a folder of landed source extracts.

Each job takes a ``SparkSession`` and the folder holding the five source
tables (``category_extracts``, ``product_extracts``, ``customer_extracts``,
``order_headers``, ``order_details``, one Parquet table each) and returns a
DataFrame.  Jobs that load tables do so into a fresh warehouse below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import DEFAULT_END, DEFAULT_START, fill_dim_dates
from starload.functions.columns import date_key, fits_decimal, key_of_date, round_half_away
from starload.operators import merge as mg
from starload.operators.changes import extract_changes
from starload.operators import scd2
from starload.operators.integrity import dimension_checks
from starload.operators.keys import add_value, key_versions
from starload.plans import star
from starload.runtime import new_folder, written
from starload.plans.loads import (
    LEGACY_MODE,
    FullReload,
    IncrementalLoad,
    IncrementalOptions,
    StepFailed,
    _Run,
    first_load,
    require_success,
    extracts_through,
    previous_extract,
    rebuild_calendar,
    refresh_facts,
    replay_dimension,
    replay_loads,
    status_frame,
    sync_dimension,
    truncate_warehouse as truncate_tables,
)
from starload.sources import extracts as ex
from starload.sources.schemas import FACT_CHANGES
from starload.sources.warehouse import Warehouse
from starload.specs import FLUSH_FILL, INCREMENTAL, FlagConvention

LAST_EXTRACT = "2000-07-01"
MIDDLE_EXTRACT = "1999-07-01"
FIRST_EXTRACT = "1998-07-01"

MONTHLY_SALES = """
WITH sold AS (
    SELECT d.MonthKey, f.Category, f.Country, f.OrderID, count(*) AS order_lines,
           sum(CAST(f.ActualOrderQuantity AS bigint)) AS quantity,
           sum(f.ActualOrderUnitPrice * f.ActualOrderQuantity) AS sales
    FROM sales_LabelledFacts f
    JOIN sales_DimDates d ON d.DateKey = f.OrderDateKey
    GROUP BY d.MonthKey, f.Category, f.Country, f.OrderID
), totals AS (
    SELECT MonthKey, Category, Country, count(*) AS orders, sum(order_lines) AS order_lines,
           sum(quantity) AS quantity, CAST(sum(sales) AS decimal(31, 2)) AS sales
    FROM sold GROUP BY MonthKey, Category, Country
)
SELECT MonthKey, MonthName, ProductCategoryName, CustomerCountry, orders, order_lines, quantity, sales
FROM totals
JOIN (SELECT DISTINCT MonthKey, MonthName FROM sales_DimDates) USING (MonthKey)
JOIN sales_Categories USING (Category)
JOIN sales_Countries USING (Country)
"""


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return ex.read_sources(spark, source_dir)


def _snap(sources, extract_date) -> star.Snapshot:
    return star.Snapshot(sources, ex.as_date(extract_date))


def _profiled(spark, sources, extract_date) -> star.Snapshot:
    """A snapshot whose key profiles are written once, so that Spark can split a hot order in joins with them."""
    return star.Snapshot(sources, ex.as_date(extract_date), new_folder(spark, "profiles"))


# ---------------------------------------------------------------- sources

def scan_source_extract(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Every order line of one extract with the declared types, repeats and nulls kept."""
    return ex.at_extract(ex.read_source(spark, source_dir, "order_details"), extract_date)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source table and extract date."""
    return ex.count_rows(_sources(spark, source_dir))


def ingest_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and extract: rows, distinct rows, null keys, conflicting keys and orphans.

    The report is written as a table in shared storage and read back.
    """
    report = ex.ingest_report(_sources(spark, source_dir))
    wh = Warehouse.create(spark)
    path = wh.write_side_table("ingest", "SourceReport", report)
    return spark.read.parquet(path)


def quarantine_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected keys per table and extract with reason and rows.

    The rejected rows themselves are written unchanged to one side table per
    source table; the source tables are only read.
    """
    sources = _sources(spark, source_dir)
    wh = Warehouse.create(spark)
    for table, df in sources.items():
        wh.write_side_table("quarantine", f"rows_{table}", ex.quarantined_rows(df, table))
    path = wh.write_side_table("quarantine", "report", ex.quarantine_report(sources))
    return spark.read.parquet(path)


def extract_dim_products(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The product dimension's source rows of one extract."""
    return star.dim_products_source(_snap(_sources(spark, source_dir), extract_date))


def extract_dim_customers(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The customer dimension's source rows of one extract."""
    return star.dim_customers_source(_snap(_sources(spark, source_dir), extract_date))


def replace_transform_view(spark: SparkSession, source_dir: str, name: str = "vETLDimProducts") -> DataFrame:
    """Define the product source view for 1999-07-01, then redefine it for 2000-07-01."""
    sources = _sources(spark, source_dir)
    for d in (MIDDLE_EXTRACT, LAST_EXTRACT):
        star.dim_products_source(_snap(sources, d)).createOrReplaceTempView(name)
    return spark.table(name)


def orders_of_known_customers(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Order headers of one extract whose customer is a loadable customer (exact match)."""
    snap = _snap(_sources(spark, source_dir), extract_date)
    known = star.dim_customers_source(snap).select(F.col("CustomerID").alias("customer_id"))
    return snap.table("order_headers").join(known, "customer_id", "left_semi").select(
        "order_id", "customer_id", "order_date", "entered_at")


def order_date_keys(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct headers with their ``yyyyMMdd`` order date key, inside the calendar."""
    snap = _snap(_sources(spark, source_dir), extract_date)
    lo, hi = key_of_date(dt.date.fromisoformat(start)), key_of_date(dt.date.fromisoformat(end))
    keyed = snap.table("order_headers").distinct().select(
        "order_id", "customer_id", date_key("order_date").alias("OrderDateKey"))
    return keyed.where(F.col("OrderDateKey").between(lo, hi))


def price_to_decimal(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Distinct order lines with the price rounded to decimal(10,2) and whether it fits."""
    snap = _snap(_sources(spark, source_dir), extract_date)
    lines = snap.table("order_details").distinct()
    rounded = round_half_away("unit_price", 2)
    fits = fits_decimal(rounded, 10, 2)
    return lines.select(
        "order_id", "product_id", "unit_price",
        F.when(fits, rounded).cast("decimal(10,2)").alias("price_2dp"),
        fits.alias("fits"))


def extract_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, returned, changed, unchanged and vanished keys between consecutive extracts.

    Each dimension's source view of every extract is built in one plan and
    compared key by key with a window (see ``starload.operators.changes``).
    """
    sources = _sources(spark, source_dir)
    parts = []
    for name, spec, table in (("products", star.PRODUCTS, "product_extracts"),
                              ("customers", star.CUSTOMERS, "customer_extracts")):
        rows = star.dim_sources_by_extract(sources, name)
        changes = extract_changes(rows, sources[table].select("extract_date"), spec)
        parts.append(changes.select(F.lit(name).alias("dimension"), "extract_date", "change", "keys"))
    return parts[0].unionByName(parts[1])


# -------------------------------------------------------------- dimensions

def stamp_version(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Product source rows as open versions starting on the extract's date key."""
    snap = _snap(_sources(spark, source_dir), extract_date)
    return scd2.stamp_version(star.dim_products_source(snap), star.PRODUCTS, INCREMENTAL,
                              key_of_date(snap.extract_date))


def _replay(spark, source_dir, which, through, options=IncrementalOptions()):
    wh = Warehouse.create(spark)
    return replay_dimension(wh, _sources(spark, source_dir), which, through, options)


def scd2_history_replay_products(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The product dimension's history, syncing every extract in date order from empty."""
    return _replay(spark, source_dir, "DimProducts", extract_date)


def scd2_history_replay_customers(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The customer dimension's history, syncing every extract in date order from empty."""
    return _replay(spark, source_dir, "DimCustomers", extract_date)


def sync_dim_products(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """DimProducts after syncing the extract onto the history of all earlier extracts."""
    return _replay(spark, source_dir, "DimProducts", extract_date)


def sync_dim_customers(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """DimCustomers after syncing the extract onto the history of all earlier extracts."""
    return _replay(spark, source_dir, "DimCustomers", extract_date)


def sync_dim_products_restamp(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Product history where each touched key's closed rows also get the run's end date."""
    return _replay(spark, source_dir, "DimProducts", extract_date, IncrementalOptions(restamp_history=True))


def sync_dim_customers_restamp(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Customer history where each touched key's closed rows also get the run's end date."""
    return _replay(spark, source_dir, "DimCustomers", extract_date, IncrementalOptions(restamp_history=True))


def sync_dim_products_case_insensitive(spark: SparkSession, source_dir: str,
                                       extract_date=LAST_EXTRACT) -> DataFrame:
    """Product history where case-only and trailing-blank changes are no change."""
    return _replay(spark, source_dir, "DimProducts", extract_date, IncrementalOptions(case_insensitive=True))


def sync_dim_customers_case_insensitive(spark: SparkSession, source_dir: str,
                                        extract_date=LAST_EXTRACT) -> DataFrame:
    """Customer history where case-only and trailing-blank changes are no change."""
    return _replay(spark, source_dir, "DimCustomers", extract_date, IncrementalOptions(case_insensitive=True))


def _step_inputs(spark, source_dir, prior_through=FIRST_EXTRACT, at=MIDDLE_EXTRACT):
    sources = _sources(spark, source_dir)
    prior = replay_dimension(Warehouse.create(spark), sources, "DimProducts", prior_through)
    snap = _snap(sources, at)
    return prior, snap, key_of_date(snap.extract_date)


def scd2_expire_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step 1 at 1999-07-01: current product rows closed because their values changed."""
    prior, snap, r = _step_inputs(spark, source_dir)
    after = scd2.scd2_expire_changed(prior, star.dim_products_source(snap), star.PRODUCTS, INCREMENTAL, r)
    return after.where((F.col("EndDate") == r) & (F.col("IsCurrent") == 0))


def scd2_insert_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step 2 at 1999-07-01: open versions for new, changed and returning products."""
    prior, snap, r = _step_inputs(spark, source_dir)
    source = star.dim_products_source(snap)
    after1 = scd2.scd2_expire_changed(prior, source, star.PRODUCTS, INCREMENTAL, r)
    after2 = scd2.scd2_insert_versions(after1, source, star.PRODUCTS, INCREMENTAL, r)
    return after2.where(F.col("StartDate") == r)


def scd2_expire_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step 3 at 1999-07-01: current rows closed because the product left the source."""
    prior, snap, r = _step_inputs(spark, source_dir)
    source = star.dim_products_source(snap)
    after1 = scd2.scd2_expire_changed(prior, source, star.PRODUCTS, INCREMENTAL, r)
    after2 = scd2.scd2_insert_versions(after1, source, star.PRODUCTS, INCREMENTAL, r)
    after3 = scd2.scd2_expire_deleted(after2, source, star.PRODUCTS, INCREMENTAL, r, star.rejected_products(snap))
    closed = after3.where((F.col("EndDate") == r) & (F.col("IsCurrent") == 0))
    return closed.join(source.select("ProductID"), "ProductID", "left_anti").select(*star.PRODUCTS.columns)


def except_new_or_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product source rows at 1999-07-01 equal to no current row of the 1998-07-01 history."""
    prior, snap, _ = _step_inputs(spark, source_dir)
    current = scd2.filter_current(prior, star.PRODUCTS, INCREMENTAL)
    return scd2.except_new_or_changed(star.dim_products_source(snap), current, star.PRODUCTS.source_columns)


def except_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of the 1998-07-01 history that do not appear unchanged at 1999-07-01."""
    prior, snap, _ = _step_inputs(spark, source_dir)
    current = scd2.filter_current(prior, star.PRODUCTS, INCREMENTAL)
    return scd2.except_deleted(current, star.dim_products_source(snap), star.PRODUCTS.source_columns)


def update_where_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closing update over every version of the new or changed products' keys."""
    prior, snap, r = _step_inputs(spark, source_dir)
    current = scd2.filter_current(prior, star.PRODUCTS, INCREMENTAL)
    keys = scd2.except_new_or_changed(star.dim_products_source(snap), current, star.PRODUCTS.source_columns)
    return scd2.update_where_in(prior, keys, ["ProductID"], {"EndDate": F.lit(r), "IsCurrent": F.lit(0)})


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the new product versions of the 1999-07-01 run, after the largest prior key."""
    sources = _sources(spark, source_dir)
    wh = Warehouse.create(spark)
    replay_dimension(wh, sources, "DimProducts", FIRST_EXTRACT)
    run = _Run(wh, "keys")
    sync_dimension(run, _snap(sources, MIDDLE_EXTRACT), "DimProducts", IncrementalOptions(),
                   key_of_date(ex.as_date(MIDDLE_EXTRACT)))
    after = run.read("DimProducts")
    return after.where(F.col("StartDate") == key_of_date(ex.as_date(MIDDLE_EXTRACT))).select("ProductID", "ProductKey")


def filter_current(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Current product versions of the history through the extract."""
    dim = _replay(spark, source_dir, "DimProducts", extract_date)
    return scd2.filter_current(dim, star.PRODUCTS, INCREMENTAL)


def list_dimension_versions(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """All product versions by ProductID then ProductKey, with their position."""
    dim = _replay(spark, source_dir, "DimProducts", extract_date)
    listed = scd2.list_versions(dim, star.PRODUCTS)
    return listed.select("position", "ProductKey", "ProductID", "ProductName", "StartDate", "EndDate", "IsCurrent")


def dimension_integrity_check(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """History checks of both replayed dimensions against the last extract."""
    sources = _sources(spark, source_dir)
    snap = _snap(sources, extract_date)
    wh = Warehouse.create(spark)
    prods = replay_dimension(wh, sources, "DimProducts", extract_date)
    custs = replay_dimension(wh, sources, "DimCustomers", extract_date)
    p = dimension_checks(prods, star.PRODUCTS, INCREMENTAL, star.dim_products_source(snap),
                         star.rejected_products(snap))
    c = dimension_checks(custs, star.CUSTOMERS, INCREMENTAL, star.dim_customers_source(snap),
                         star.rejected_customers(snap))
    return (p.select(F.lit("products").alias("dimension"), "check_name", "violations")
            .unionByName(c.select(F.lit("customers").alias("dimension"), "check_name", "violations")))


# ------------------------------------------------------------------- facts

def _dims_through(spark, sources, extract_date):
    wh = Warehouse.create(spark)
    prods = replay_dimension(wh, sources, "DimProducts", extract_date)
    custs = replay_dimension(wh, sources, "DimCustomers", extract_date)
    return prods, custs, fill_dim_dates(spark)


def extract_fact_orders(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT,
                        versions: str = "latest", quarantine_dir: str | None = None) -> DataFrame:
    """Order lines of the extract keyed against the dimension histories through it.

    Conflicting lines, lines of conflicting headers and oversize prices go to
    ``quarantine_dir`` with their reason, by default a new folder below the shared one.
    """
    sources = _sources(spark, source_dir)
    snap = _profiled(spark, sources, extract_date)
    prods, custs, dates = _dims_through(spark, sources, extract_date)
    star.quarantined_lines(snap).write.mode("overwrite").parquet(quarantine_dir or new_folder(spark, "quarantined-lines"))
    return star.fact_orders_source(snap, prods, custs, dates, versions)


def extract_fact_orders_all_versions(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The fact source joined to every customer and product version."""
    return extract_fact_orders(spark, source_dir, extract_date, versions="all")


def extract_fact_orders_at_order_date(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The fact source keyed to the customer and product versions valid on each order's date."""
    return extract_fact_orders(spark, source_dir, extract_date, versions="order_date")


def dropped_fact_lines_report(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Distinct order lines of the extract per reason the fact build leaves them out."""
    sources = _sources(spark, source_dir)
    prods, custs, dates = _dims_through(spark, sources, extract_date)
    return star.dropped_lines_report(_profiled(spark, sources, extract_date), prods, custs, dates)


def load_facts_with_placeholder_members(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """FactOrders with the sales of unknown products and customers, under placeholder members of the dimensions."""
    sources, wh = _sources(spark, source_dir), Warehouse.create(spark)
    for which in ("DimProducts", "DimCustomers"):
        replay_dimension(wh, sources, which, extract_date)
    refresh_facts(wh, sources, extract_date, unknown="placeholder")
    return wh.read("FactOrders")


def complete_placeholder_members(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Every placeholder member of a series of loads: when it was added, when its attributes came, and its order lines."""
    sources, wh = _sources(spark, source_dir), Warehouse.create(spark)
    members, completed, options = [], [], IncrementalOptions(unknown_members="placeholder")
    for d in extracts_through(sources, extract_date):
        load = IncrementalLoad(wh, sources, d, options=options)
        _complete(load)
        for name, spec in (("products", star.PRODUCTS), ("customers", star.CUSTOMERS)):
            dim, unnamed = wh.read(spec.name), scd2.is_placeholder(spec)
            rows = lambda which, date: dim.where(which).select(
                F.lit(name).alias("dimension"), F.col(spec.business_key[0]).cast("string").alias("business_key"),
                F.col(spec.surrogate_key).alias("key"), date)
            members.append(rows(unnamed & (F.col("StartDate") == key_of_date(d)), F.col("StartDate").alias("added")))
            completed.append(rows(~unnamed, F.lit(key_of_date(d)).alias("completed")))
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    named = union(completed).groupBy("dimension", "key").agg(F.min("completed").alias("completed"))
    facts = wh.read("FactOrders")
    sold = union([
        facts.groupBy(F.lit(name).alias("dimension"), F.col(spec.surrogate_key).alias("_sold")).agg(F.count(F.lit(1)).alias("n"))
        .join(wh.read(spec.name).select(F.col(spec.surrogate_key).alias("_sold"), F.col(spec.business_key[0]).cast("string").alias("business_key")), "_sold")
        for name, spec in (("products", star.PRODUCTS), ("customers", star.CUSTOMERS))])
    lines = sold.groupBy("dimension", "business_key").agg(F.sum("n").alias("order_lines"))
    return (union(members).join(named, ["dimension", "key"], "left").join(lines, ["dimension", "business_key"], "left")
            .select("dimension", "business_key", "added", "completed", F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines")))


def fact_orders_changed_lines(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The change log of incremental loads: every fact line they inserted, updated or deleted, before and after."""
    return _warehouse_after(spark, _sources(spark, source_dir), extract_date).read(FACT_CHANGES)


def lookup_product_key_latest(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Order and product pairs with the product's newest surrogate key."""
    sources = _sources(spark, source_dir)
    dim = replay_dimension(Warehouse.create(spark), sources, "DimProducts", extract_date)
    pairs = (_snap(sources, extract_date).table("order_details").select("order_id", "product_id")
             .where(F.col("product_id").isNotNull()).distinct())
    latest = key_versions(dim, star.PRODUCTS, "latest").withColumnRenamed("ProductID", "product_id")
    return pairs.join(latest, "product_id", "inner").select("order_id", "product_id", "ProductKey")


def lookup_customer_key_all_versions(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Order and customer pairs joined to every version of the customer."""
    sources = _sources(spark, source_dir)
    dim = replay_dimension(Warehouse.create(spark), sources, "DimCustomers", extract_date)
    pairs = _snap(sources, extract_date).table("order_headers").select("order_id", "customer_id").distinct()
    versions = key_versions(dim, star.CUSTOMERS, "all").withColumnRenamed("CustomerID", "customer_id")
    return pairs.join(versions, "customer_id", "inner").select("order_id", "customer_id", "CustomerKey")


# --------------------------------------------------------------- full reload

def _full_reload(spark, source_dir, extract_date=LAST_EXTRACT, conv: FlagConvention = FLUSH_FILL, **kw):
    wh = Warehouse.create(spark, conv.flag_type)
    load = FullReload(wh, _sources(spark, source_dir), extract_date, conv, **kw)
    status = load.execute()
    return wh, load, status


def _first_load(spark, source_dir, which, extract_date):
    wh = Warehouse.create(spark, FLUSH_FILL.flag_type)
    first_load(wh, _sources(spark, source_dir), which, extract_date)
    return wh


def full_reload(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Flush and fill the star from one extract; the seven-step status report."""
    _, load, _ = _full_reload(spark, source_dir, extract_date)
    return status_frame(spark, load.results)


def full_reload_dim_products(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """DimProducts after a first load from one extract."""
    return _first_load(spark, source_dir, "DimProducts", extract_date).read("DimProducts")


def full_reload_dim_customers(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """DimCustomers after a first load from one extract."""
    return _first_load(spark, source_dir, "DimCustomers", extract_date).read("DimCustomers")


def full_reload_fact_orders(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """FactOrders after a first load from one extract."""
    wh, load, _ = _full_reload(spark, source_dir, extract_date)
    require_success(load.results)
    return wh.read("FactOrders")


def scan_warehouse_table(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """DimProducts read back after a full reload, with its eight declared columns."""
    return _first_load(spark, source_dir, "DimProducts", extract_date).read("DimProducts")


def truncate_warehouse(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Empty the four tables of a loaded warehouse; their row counts afterwards."""
    wh, load, _ = _full_reload(spark, source_dir, extract_date)
    require_success(load.results)
    truncate_tables(wh)
    rows = [(t, wh.read(t).count()) for t in wh.schemas]
    return spark.createDataFrame(rows, "table_name string, rows bigint")



def load_if_empty_products(spark: SparkSession, source_dir: str, loaded_from=FIRST_EXTRACT,
                           refill_from=LAST_EXTRACT) -> DataFrame:
    """Fill DimProducts only when empty: a filled table stays as it was."""
    sources = _sources(spark, source_dir)
    wh = Warehouse.create(spark, FLUSH_FILL.flag_type)
    for extract_date in (loaded_from, refill_from):
        first_load(wh, sources, "DimProducts", extract_date)
    return wh.read("DimProducts")


def load_status_report(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT,
                       calendar_start: str = "13/01/1990", on_error: str = "continue") -> DataFrame:
    """A full reload whose calendar step gets an invalid start date, reported per step."""
    _, load, _ = _full_reload(spark, source_dir, extract_date, calendar=(calendar_start, "12/31/1999"),
                              on_error=on_error)
    return status_frame(spark, load.results)


# --------------------------------------------------------- incremental load

def _complete(load: FullReload | IncrementalLoad) -> None:
    """Run a load whose tables are read afterwards, so a failed step must raise."""
    load.execute()
    require_success(load.results)


def monthly_sales_report(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Sales per calendar month, product category and customer country, in SQL over the loaded tables.

    The tables become session views named ``sales_DimProducts`` and so on.
    """
    return monthly_sales(_warehouse_after(spark, _sources(spark, source_dir), extract_date))


def monthly_sales(wh: Warehouse) -> DataFrame:
    """``MONTHLY_SALES`` of a warehouse.

    Facts are counted by numbers for their category and country, the smallest surrogate key with that name; names come last.
    """
    wh.create_views("sales_")
    facts = wh.read("FactOrders")
    for spec, name, number, view in ((star.PRODUCTS, "ProductCategoryName", "Category", "sales_Categories"),
                                     (star.CUSTOMERS, "CustomerCountry", "Country", "sales_Countries")):
        members, key = wh.read(spec.name).select(spec.surrogate_key, name), spec.surrogate_key
        names = written(members.groupBy(name).agg(F.min(key).alias(number)), "names")
        names.createOrReplaceTempView(view)
        numbered = members.alias("m").join(names.alias("n"), F.col(f"m.{name}").eqNullSafe(F.col(f"n.{name}"))).select(key, number)
        facts = add_value(facts, numbered, key, number)
    facts.createOrReplaceTempView("sales_LabelledFacts")
    return wh.spark.sql(MONTHLY_SALES)


def _warehouse_after(spark, sources, through, options=IncrementalOptions()):
    wh = Warehouse.create(spark)
    if through is not None:
        replay_loads(wh, sources, through, options)
    return wh


def incremental_load(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """One incremental run on the warehouse of all earlier extracts; its status report."""
    sources = _sources(spark, source_dir)
    wh = _warehouse_after(spark, sources, previous_extract(sources, extract_date))
    return IncrementalLoad(wh, sources, extract_date).execute()


def incremental_load_from_empty(spark: SparkSession, source_dir: str, extract_date=FIRST_EXTRACT) -> DataFrame:
    """FactOrders after an incremental run on an empty warehouse."""
    sources = _sources(spark, source_dir)
    wh = Warehouse.create(spark)
    _complete(IncrementalLoad(wh, sources, extract_date))
    return wh.read("FactOrders")


def incremental_load_restart(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """DimProducts after a run stopped before its fact merge and then started again."""
    sources = _sources(spark, source_dir)
    wh = _warehouse_after(spark, sources, previous_extract(sources, extract_date))
    IncrementalLoad(wh, sources, extract_date).execute(stop_before=4)
    resumed = Warehouse(spark, wh.root)
    _complete(IncrementalLoad(resumed, sources, extract_date))
    return resumed.read("DimProducts")


def incremental_load_rerun_noop(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Rows each table changes when a completed run is repeated (none), and its size."""
    sources = _sources(spark, source_dir)
    wh = _warehouse_after(spark, sources, extract_date)
    before = {t: wh.read(t) for t in wh.schemas}
    _complete(IncrementalLoad(wh, sources, extract_date))
    rows = []
    for t in wh.schemas:
        after = wh.read(t)
        rows.append((t, mg.rows_changed(before[t], after), after.count()))
    return spark.createDataFrame(rows, "table_name string, rows_changed bigint, rows bigint")


def replay_fact_history(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """FactOrders after incremental loads of every extract in date order."""
    sources = _sources(spark, source_dir)
    return _warehouse_after(spark, sources, extract_date).read("FactOrders")


def full_reload_then_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full reload at the first extract with incremental flags, then incremental runs."""
    sources = _sources(spark, source_dir)
    wh = Warehouse.create(spark)
    dates = extracts_through(sources, None)
    _complete(FullReload(wh, sources, dates[0], INCREMENTAL))
    for d in dates[1:]:
        _complete(IncrementalLoad(wh, sources, d))
    return wh.read("DimProducts")


def incremental_load_legacy_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three runs with the legacy loader's choices; status per run and step."""
    sources = _sources(spark, source_dir)
    wh = Warehouse.create(spark)
    rows = []
    for d, results in replay_loads(wh, sources, None, LEGACY_MODE):
        rows += [(d, r.step, r.name, r.status, r.rows) for r in results]
    return spark.createDataFrame(rows, "run_date date, Step int, Object string, Status int, Rows bigint")


def rebuild_dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """DimDates after a refused rebuild (1995-1999) and an accepted one (1990-2000)."""
    sources = _sources(spark, source_dir)
    wh = _warehouse_after(spark, sources, LAST_EXTRACT)
    for bounds in (("1995-01-01", "1999-12-31"), ("1990-01-01", "2000-12-31")):
        run = _Run(wh, "calendar")
        try:
            rebuild_calendar(run, bounds)
        except StepFailed:
            continue
        run.publish(["DimDates"])
    return wh.read("DimDates")


# ------------------------------------------------------------------- merge

def _merge_inputs(spark, source_dir, extract_date=LAST_EXTRACT):
    sources = _sources(spark, source_dir)
    wh = _warehouse_after(spark, sources, previous_extract(sources, extract_date))
    load = IncrementalLoad(wh, sources, extract_date)
    load.execute(stop_before=4)
    if any(r.status != 1 for r in load.results):
        raise RuntimeError(f"dimension steps failed: {[(r.name, r.message) for r in load.results]}")
    return wh.read("FactOrders"), load.fact_source(), load


def sync_fact_orders(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Every fact key of the run with its merge action and resulting values."""
    sources = _sources(spark, source_dir)
    wh = _warehouse_after(spark, sources, previous_extract(sources, extract_date))
    load = IncrementalLoad(wh, sources, extract_date)
    _complete(load)
    return load.actions().select("OrderID", "ProductKey", "CustomerKey", "OrderDateKey",
                               "ActualOrderUnitPrice", "ActualOrderQuantity", "action")


def sync_fact_orders_by_order_id(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """The fact merge matched on OrderID alone: status -1 and no change on conflicts."""
    target, source, load = _merge_inputs(spark, source_dir, extract_date)
    wh = load.wh
    status, rows = 1, None
    if not mg.merge_conflicts(target, source, ["OrderID"]).isEmpty():
        status = -1
    else:
        actions = mg.merge_actions(target, source, ["OrderID"], check_conflicts=False)
        load.run.stage("FactOrders", mg.merged_table(actions, star.FACT_COLUMNS))
        load.run.publish()
    rows = wh.read("FactOrders").count()
    return spark.createDataFrame([("pETLSyncFactOrders", status, rows)], "Object string, Status int, Rows bigint")


def merge_conflicts(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Order numbers with a target row and several source rows."""
    target, source, _ = _merge_inputs(spark, source_dir, extract_date)
    return mg.merge_conflicts(target, source, ["OrderID"])


def merge_insert(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Source fact rows whose key has no target row."""
    target, source, _ = _merge_inputs(spark, source_dir, extract_date)
    return mg.merge_insert(target, source, star.FACT_KEY)


def merge_update(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Matched fact keys with the source's values and whether they change."""
    target, source, _ = _merge_inputs(spark, source_dir, extract_date)
    return mg.merge_update(target, source, star.FACT_KEY)


def merge_delete(spark: SparkSession, source_dir: str, extract_date=LAST_EXTRACT) -> DataFrame:
    """Target fact rows whose key no longer comes from the source."""
    target, source, _ = _merge_inputs(spark, source_dir, extract_date)
    return mg.merge_delete(target, source, star.FACT_KEY)

