"""Jobs as they are started, on tables with nulls, repeats and conflicts, against the plain-Python model."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.functions.calendar import fill_dim_dates
from starload.plans import jobs, star
from starload.plans.loads import FullReload, first_load, truncate_warehouse
from starload.sources.extracts import read_sources
from starload.sources.schemas import SOURCE_SCHEMAS
from starload.sources.warehouse import Warehouse
from starload.specs import FLUSH_FILL
from tests import model


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def src(folder):
    return model.load(folder)


@pytest.fixture(scope="module")
def dims(src):
    return model.replay(src, "products"), model.replay(src, "customers")


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_lookups_by_newest_and_by_every_version(spark, folder, src, dims):
    last = model.extract_dates(src)[-1]
    newest = {r["bk"]: r["key"] for r in sorted(dims[0], key=lambda r: r["key"])}
    pairs = {(r["order_id"], r["product_id"]) for r in model.at(src, "order_details", last)}
    expected = Counter((o, p, newest[p]) for o, p in pairs if p in newest)
    assert _rows(jobs.lookup_product_key_latest(spark, folder)) == expected
    heads = {(r["order_id"], r["customer_id"]) for r in model.at(src, "order_headers", last)}
    expected = Counter((o, c, r["key"]) for o, c in heads for r in dims[1] if r["bk"] == c)
    assert _rows(jobs.lookup_customer_key_all_versions(spark, folder)) == expected


def test_current_and_listed_versions(spark, folder, dims):
    current = jobs.filter_current(spark, folder).select("ProductKey", "ProductID", "EndDate")
    assert _rows(current) == Counter((r["key"], r["bk"], None) for r in dims[0] if r["cur"] == 1)
    listed = jobs.list_dimension_versions(spark, folder).select("position", "ProductID", "ProductKey")
    ordered = sorted((r["bk"], r["key"]) for r in dims[0])
    assert sorted(map(tuple, listed.collect())) == [(i, *r) for i, r in enumerate(ordered, 1)]


def test_reload_then_incremental_runs_keep_one_flag_convention(spark, folder, dims):
    found = jobs.full_reload_then_incremental(spark, folder).select("ProductID", "StartDate", "EndDate", "IsCurrent")
    assert _rows(found) == Counter((r["bk"], r["start"], r["end"], r["cur"]) for r in dims[0])


def test_calendar_that_lacks_fact_dates_is_refused(spark, folder):
    keys = [r.DateKey for r in jobs.rebuild_dim_dates(spark, folder).orderBy("DateKey").collect()]
    assert (keys[0], keys[-1], len(keys)) == (19900101, 20001231, 4018)


def test_sales_report_adds_up_to_the_facts(spark, folder, src, dims):
    facts = model.fact_source(src, model.extract_dates(src)[-1], *dims)
    sales = sum(n * price * quantity for (*_, price, quantity), n in facts.items() if None not in (price, quantity))
    assert jobs.monthly_sales_report(spark, folder).agg(F.sum("sales")).first()[0] == sales


def test_emptied_tables_fill_again_from_key_one(spark, folder):
    assert {r.rows for r in jobs.truncate_warehouse(spark, folder).collect()} == {0}
    wh, sources = Warehouse.create(spark, FLUSH_FILL.flag_type), read_sources(spark, folder)
    days = [dt.date(1998, 7, 1), dt.date(2000, 7, 1)]
    assert first_load(wh, sources, "DimProducts", days[0])
    filled = _rows(wh.read("DimProducts"))
    assert not first_load(wh, sources, "DimProducts", days[1])  # a filled table stays as it is
    assert _rows(wh.read("DimProducts")) == filled
    truncate_warehouse(wh)
    assert wh.read("DimProducts").schema == wh.empty("DimProducts").schema and wh.count("DimProducts") == 0
    assert first_load(wh, sources, "DimProducts", days[1])
    keys = wh.read("DimProducts").agg(F.min("ProductKey"), F.max("ProductKey"), F.count("ProductKey")).first()
    assert keys[0] == 1 and keys[1] == keys[2]


def test_facts_without_a_parent_are_not_published(spark, folder):
    wh, sources = Warehouse.create(spark, FLUSH_FILL.flag_type), read_sources(spark, folder)
    day = dt.date(2000, 7, 1)
    FullReload(wh, sources, day).execute()
    before = {t: _rows(wh.read(t)) for t in ("DimProducts", "FactOrders")}
    load = FullReload(wh, sources, day)
    load.stage()
    row = wh.spark.createDataFrame([(1, 1, 19960101, -1, None, None)], wh.schemas["FactOrders"])  # no product has this key
    load.run.stage("FactOrders", row)
    last = load.check_and_publish()[-1]
    assert (last.step, last.status, last.rows) == (7, -1, 1) and not load.published
    assert {t: _rows(wh.read(t)) for t in before} == before


def test_an_order_with_most_lines_is_split_over_tasks(spark, folder, tmp_path):
    """Spark marks a join whose hot key it splits; both of its sides must come from a shuffle for that."""
    day, n = dt.date(2000, 7, 1), 40_000
    lines = spark.range(n).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(1).alias("order_id"), F.col("id").alias("product_id"),
        F.lit(2).alias("unit_price"), F.lit(1).alias("quantity"), F.lit(day).alias("extract_date"))
    heads = spark.range(n).select(
        F.col("id").alias("order_id"), F.lit("c").alias("customer_id"), F.lit(dt.datetime(1996, 5, 1)).alias("order_date"),
        F.lit(dt.datetime(1996, 5, 1)).alias("entered_at"), F.lit(day).alias("extract_date"))
    typed = lambda df, table: df.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[table]])
    sources = {"order_details": typed(lines, "order_details"), "order_headers": typed(heads, "order_headers")}
    products = spark.range(n).select(F.col("id").cast("int").alias("ProductID"), F.col("id").alias("ProductKey"), F.lit(19960101).alias("StartDate"))
    customers = spark.createDataFrame([("c", 1, 19960101)], "CustomerID string, CustomerKey long, StartDate int")
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "100000", "spark.sql.adaptive.autoBroadcastJoinThreshold": "100000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        snap = star.Snapshot(sources, day, str(tmp_path / "profiles"))
        facts = star.fact_orders_source(snap, products, customers, fill_dim_dates(spark))
        assert len(facts.collect()) == n
        assert "skew=true" in facts._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
