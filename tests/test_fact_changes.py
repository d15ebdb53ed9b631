"""The monthly fact merge, its change log, placeholder members, refused extracts and the daily load."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starload.functions.calendar import run_date
from starload.plans import jobs, reports
from starload.plans.daily import CATALOG_TABLES, daily_load
from starload.plans.loads import IncrementalLoad, IncrementalOptions, refresh_facts, replay_dimension, replay_loads
from starload.plans.star import FACT_KEY
from starload.sources.extracts import SchemaMismatchError, at_extract, extract_dates, read_sources
from starload.sources.schemas import FACT_CHANGES
from starload.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_sources(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def loaded(spark, sources):
    """A warehouse after every extract; tests only read it or end where they began."""
    wh = Warehouse.create(spark)
    replay_loads(wh, sources, None)
    return wh


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _replayed(log):
    """The facts that follow from applying a change log in order."""
    facts, values = {}, ["CustomerKey", "OrderDateKey", "ActualOrderUnitPrice", "ActualOrderQuantity"]
    for r in sorted(log.collect(), key=lambda r: r.RunDate):
        key, before, after = (r.OrderID, r.ProductKey), tuple(r[f"{c}Before"] for c in values), tuple(r[f"{c}After"] for c in values)
        if r.action == "insert":
            assert key not in facts and before == (None,) * 4
        else:
            assert facts.pop(key) == before
        if r.action != "delete":
            facts[key] = after
        assert before != after
    return Counter((o, c, d, p, price, n) for (o, p), (c, d, price, n) in facts.items())


def test_change_log_replays_to_the_facts(loaded):
    assert _replayed(loaded.read(FACT_CHANGES)) == _rows(loaded.read("FactOrders"))


def test_repeated_run_writes_no_month_and_no_change(loaded, sources):
    last = extract_dates(sources["product_extracts"])[-1]
    before = loaded.published
    load = IncrementalLoad(loaded, sources, last)
    load.execute()
    assert [r.status for r in load.results] == [1] * 4
    for table in ("FactOrders", FACT_CHANGES):
        assert loaded.published[table] == before[table]


def test_merge_rewrites_only_changed_months(spark, sources):
    d = extract_dates(sources["product_extracts"])[1]
    wh = Warehouse.create(spark)
    for which in ("DimProducts", "DimCustomers"):
        replay_dimension(wh, sources, which, d)
    few = sources["order_headers"].where(F.col("entered_at") < F.lit(dt.datetime(1999, 3, 1)).cast("timestamp_ntz"))
    refresh_facts(wh, sources | {"order_headers": few}, d)
    before, old = wh.published["FactOrders"], wh.read("FactOrders").collect()
    run, merge = refresh_facts(wh, sources, d)
    after, new = wh.published["FactOrders"], wh.read("FactOrders").collect()
    report = {r.MonthKey: r for r in merge.month_report(run).collect()}
    changed = Counter(r.OrderDateKey // 100 for r in {*old} ^ {*new})
    assert changed and len(changed) < len(report)
    for month, r in report.items():
        assert r.rows == sum(x.OrderDateKey // 100 == month for x in new)
        assert r.rewritten == (month in changed) == (r.changed_rows > 0)
        assert (before.get(str(month)) == after.get(str(month))) == (month not in changed)
    facts = jobs.star.fact_orders_source(jobs._snap(sources, d), *[wh.read(t) for t in ("DimProducts", "DimCustomers", "DimDates")])
    assert _rows(facts) == Counter(map(tuple, new))
    assert not any(r.rewritten for r in refresh_facts(wh, sources, d)[1].month_report(run).collect())


def test_a_month_can_lose_all_its_facts(spark, sources):
    d = extract_dates(sources["product_extracts"])[0]
    wh = Warehouse.create(spark)
    for which in ("DimProducts", "DimCustomers"):
        replay_dimension(wh, sources, which, d)
    refresh_facts(wh, sources, d)
    months = {int(m) for m in wh.published["FactOrders"]}
    lost = max(months)
    gone = wh.read("FactOrders").where(F.floor(F.col("OrderDateKey") / 100) == lost).select(F.col("OrderID").alias("order_id"))
    kept = sources["order_headers"].join(gone.distinct(), "order_id", "left_anti").select(sources["order_headers"].columns)
    run, merge = refresh_facts(wh, sources | {"order_headers": kept}, d)
    report = {r.MonthKey: tuple(r) for r in merge.month_report(run).collect()}
    assert {int(m) for m in wh.published["FactOrders"]} == months - {lost}
    assert report[lost][1] == 0 and report[lost][3] and sum(r[3] for r in report.values()) == 1


def test_placeholders_keep_every_sale(spark, sources):
    last = extract_dates(sources["product_extracts"])[-1]
    plain, wh = Warehouse.create(spark), Warehouse.create(spark)
    for which in ("DimProducts", "DimCustomers"):
        for w in (plain, wh):
            replay_dimension(w, sources, which, last)
    refresh_facts(plain, sources, last)
    run, _ = refresh_facts(wh, sources, last, unknown="placeholder")
    facts, dims = _rows(wh.read("FactOrders")), {t: _rows(wh.read(t)) for t in ("DimProducts", "DimCustomers")}
    assert not _rows(plain.read("FactOrders")) - facts
    reasons = {r.reason: r.lines for r in jobs.star.dropped_lines_report(
        jobs._snap(sources, last), *[wh.read(t) for t in ("DimProducts", "DimCustomers", "DimDates")]).collect()}
    assert reasons["loaded"] == sum(facts.values()) > plain.count("FactOrders")
    assert all(r.passed for r in run.check_foreign_keys().collect())
    for table, key in (("DimProducts", "ProductID"), ("DimCustomers", "CustomerID")):
        added = wh.read(table).join(plain.read(table).select(key), key, "left_anti").collect()
        first = plain.count(table) + 1
        assert [r[key] for r in sorted(added, key=lambda r: r[1])] == sorted(r[key] for r in added)
        assert sorted(r[1] for r in added) == list(range(first, first + len(added))) and added
    refresh_facts(wh, sources, last, unknown="placeholder")
    assert facts == _rows(wh.read("FactOrders")) and dims == {t: _rows(wh.read(t)) for t in dims}


def test_placeholders_are_completed_in_place(spark, data_dir):
    rows = jobs.complete_placeholder_members(spark, f"{data_dir}/odd").collect()
    keys = [(r.dimension, r.business_key) for r in rows]
    assert len(set(keys)) == len(keys) and any(r.completed for r in rows) and any(r.completed is None for r in rows)
    assert all(r.completed is None or r.completed > r.added for r in rows)


def test_incomplete_extract_is_refused(spark, sources):
    dates = extract_dates(sources["product_extracts"])
    wh = Warehouse.create(spark)
    options = IncrementalOptions(most_missing=0.1)
    replay_loads(wh, sources, dates[0], options)  # the first load is never refused
    before = wh.published
    broken = sources["order_headers"].where("order_id % 3 = 0")
    load = IncrementalLoad(wh, sources | {"order_headers": broken}, dates[1], options=options)
    report = load.execute().collect()
    assert report[-1].Status == -1 and "FactOrders loses" in report[-1].Message and wh.published == before
    assert "FactOrders" not in load.run.staged  # no month was written for it
    assert wh.read_side_table(load.run.run_id, "StatusReport").count() == 4
    complete = IncrementalLoad(wh, sources, dates[1], options=options)
    assert all(r.Status == 1 for r in complete.execute().collect())


def test_daily_load_reads_tables_by_name(spark, sources):
    dates = extract_dates(sources["product_extracts"])
    wh, dated = Warehouse.create(spark), Warehouse.create(spark)
    for w in (wh, dated):
        replay_loads(w, sources, dates[0])
    before = wh.published
    for name, table in CATALOG_TABLES.items():
        at_extract(sources[table], dates[1]).createOrReplaceTempView(name)
    spark.table("Orders").drop("customer_id").createOrReplaceTempView("Orders")
    with pytest.raises(SchemaMismatchError, match="customer_id"):
        daily_load(wh)
    spark.catalog.dropTempView("Orders")
    with pytest.raises(AnalysisException):
        daily_load(wh)
    assert wh.published == before
    at_extract(sources["order_headers"], dates[1]).createOrReplaceTempView("Orders")
    report = {r.table_name: r for r in daily_load(wh).collect()}
    IncrementalLoad(dated, sources, dates[1]).execute()
    assert _rows(spark.sql("SELECT * FROM FactOrders")) == _rows(dated.read("FactOrders"))
    day = dated.read("DimProducts").where(f"StartDate = {dates[1]:%Y%m%d}").count()
    assert report["DimProducts"].opened == day and report["FactOrders"].opened is None
    assert {t: r.rows for t, r in report.items()} == {t: dated.read(t).count() for t in report}


def test_run_date_is_today_in_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for name, hours in (("Pacific/Kiritimati", 14), ("Etc/GMT+12", -12)):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(run_date(spark) - (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=hours)).date())
        assert found == [dt.timedelta(0)] * 2 and run_date(spark, "2000-07-01") == dt.date(2000, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reload_and_incremental_differ_only_in_kept_members(spark, data_dir):
    rows = reports.compare_reload_with_incremental(spark, f"{data_dir}/odd").collect()
    assert rows and all(r.difference == "only_incremental" and not (r.product_in_reload and r.customer_in_reload) for r in rows)


def test_category_report_covers_every_fact(spark, data_dir, loaded):
    rows = reports.sales_by_sold_and_current_category(spark, f"{data_dir}/odd").collect()
    newest = loaded.read("FactOrders").join(loaded.read("DimProducts"), "ProductKey")
    expected = Counter()
    for r in newest.collect():
        expected[r.OrderDateKey // 10000, r.ProductCategoryID] += 1
    found = Counter()
    for r in rows:
        found[r.YearKey, r.current_category] += r.order_lines
    assert found == expected and any(r.sold_category != r.current_category for r in rows)


def test_retention_counts_customers_once(spark, data_dir, loaded):
    rows = reports.customer_retention_by_quarter(spark, f"{data_dir}/odd").collect()
    facts = loaded.read("FactOrders").join(loaded.read("DimCustomers").select("CustomerKey", "CustomerID"), "CustomerKey").collect()
    quarter = lambda key: key // 10000 * 100 + (key // 100 % 100 + 2) // 3
    first, orders = {}, {}
    for r in facts:
        q = quarter(r.OrderDateKey)
        first[r.CustomerID] = min(q, first.get(r.CustomerID, q))
        orders.setdefault((r.CustomerID, q), set()).add(r.OrderID)
    expected = {}
    for (customer, q), ids in orders.items():
        active, n = expected.get((first[customer], q), (0, 0))
        expected[first[customer], q] = active + 1, n + len(ids)
    assert {(r.first_quarter, r.order_quarter): (r.active_customers, r.orders) for r in rows} == expected
    sizes = Counter(first.values())
    assert all(r.cohort_customers == sizes[r.first_quarter] for r in rows)
