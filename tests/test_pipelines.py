"""Jobs on the small test tables against the plain-Python model of their semantics."""

from collections import Counter

import pytest

from starload.plans import jobs
from starload.plans.loads import IncrementalLoad, replay_loads
from starload.sources.extracts import read_sources
from starload.sources.warehouse import Warehouse
from tests import model

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, model.load(folder)


def _dim_rows(df, bk, vals):
    return Counter((r[0], r[bk], *[r[v] for v in vals], r.StartDate, r.EndDate, r.IsCurrent) for r in df.collect())


PRODUCT_VALS = ["ProductName", "ProductCategoryID", "ProductCategoryName"]
CUSTOMER_VALS = ["CustomerName", "CustomerCity", "CustomerCountry"]


@pytest.mark.parametrize("restamp,ci", [(False, False), (True, False), (False, True)])
def test_product_history(spark, tables, restamp, ci):
    folder, src = tables
    fn = (jobs.sync_dim_products_restamp if restamp else
          jobs.sync_dim_products_case_insensitive if ci else jobs.scd2_history_replay_products)
    got = _dim_rows(fn(spark, folder), "ProductID", PRODUCT_VALS)
    assert got == model.as_rows(model.replay(src, "products", restamp=restamp, ci=ci))


@pytest.mark.parametrize("restamp,ci", [(False, False), (True, False), (False, True)])
def test_customer_history(spark, tables, restamp, ci):
    folder, src = tables
    fn = (jobs.sync_dim_customers_restamp if restamp else
          jobs.sync_dim_customers_case_insensitive if ci else jobs.scd2_history_replay_customers)
    got = _dim_rows(fn(spark, folder), "CustomerID", CUSTOMER_VALS)
    assert got == model.as_rows(model.replay(src, "customers", restamp=restamp, ci=ci))


@pytest.mark.parametrize("versions", ["latest", "all"])
def test_fact_source(spark, tables, versions):
    folder, src = tables
    last = model.extract_dates(src)[-1]
    got = Counter(tuple(r) for r in jobs.extract_fact_orders(spark, folder, versions=versions).collect())
    exp = model.fact_source(src, last, model.replay(src, "products"), model.replay(src, "customers"),
                            versions=versions)
    assert got == exp


def test_replayed_facts_and_last_merge(spark, tables):
    folder, src = tables
    dates = model.extract_dates(src)
    sources = read_sources(spark, folder)
    wh = Warehouse.create(spark)
    replay_loads(wh, sources, dates[-2])
    before = Counter(tuple(r) for r in wh.read("FactOrders").collect())
    load = IncrementalLoad(wh, sources, dates[-1])
    load.execute()
    assert all(r.status == 1 for r in load.results)
    after = Counter(tuple(r) for r in wh.read("FactOrders").collect())
    exp = model.fact_source(src, dates[-1], model.replay(src, "products"), model.replay(src, "customers"))
    assert after == exp
    acts = Counter(r.action for r in load.actions().collect())
    assert acts == model.merge(before, exp)
    rerun = IncrementalLoad(wh, sources, dates[-1])
    rerun.execute()
    assert Counter(r.action for r in rerun.actions().collect()) == Counter({"unchanged": sum(exp.values())})
    assert Counter(tuple(r) for r in wh.read("FactOrders").collect()) == exp


def test_dropped_lines_sum_to_distinct_lines(spark, tables):
    folder, src = tables
    last = model.extract_dates(src)[-1]
    report = {r.reason: r.lines for r in jobs.dropped_fact_lines_report(spark, folder).collect()}
    distinct = {tuple(sorted(r.items())) for r in model.at(src, "order_details", last)}
    assert sum(report.values()) == len(distinct)
    exp = model.fact_source(src, last, model.replay(src, "products"), model.replay(src, "customers"))
    assert report["loaded"] == sum(exp.values())
    assert len(report) == 11


def test_full_reload_report_and_repeat(spark, tables):
    folder, _ = tables
    a = [tuple(r) for r in jobs.full_reload(spark, folder).orderBy("Step").collect()]
    assert [r[0] for r in a] == list(range(1, 8)) and all(r[2] == 1 for r in a)
    assert a[0][3] == 0 and a[1][3] == 0 and a[6][3] == 0
    b = [tuple(r) for r in jobs.full_reload(spark, folder).orderBy("Step").collect()]
    assert [r[:4] for r in a] == [r[:4] for r in b]


def test_status_report_continue_after_bad_calendar(spark, tables):
    folder, _ = tables
    rows = {r.Step: r for r in jobs.load_status_report(spark, folder).collect()}
    assert rows[5].Status == -1 and rows[5].Rows == 0 and "13/01/1990" in rows[5].Message
    assert (rows[6].Status, rows[6].Rows, rows[7].Status, rows[7].Rows) == (1, 0, 1, 0)
    stop = jobs.load_status_report(spark, folder, on_error="stop").collect()
    assert sorted(r.Step for r in stop) == [1, 2, 3, 4, 5]


def test_legacy_mode_fact_merge_fails_after_first_run(spark, tables):
    folder, _ = tables
    rows = jobs.incremental_load_legacy_mode(spark, folder).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_date, {})[r.Step] = r
    runs = sorted(by_run)
    assert all(r.Status == 1 for r in by_run[runs[0]].values())
    for d in runs[1:]:
        assert [by_run[d][s].Status for s in (1, 2, 3, 4)] == [1, 1, 1, -1]
        assert by_run[d][4].Rows == by_run[runs[0]][4].Rows


def test_restart_equals_uninterrupted_run(spark, tables):
    folder, _ = tables
    restarted = Counter(tuple(r) for r in jobs.incremental_load_restart(spark, folder).collect())
    straight = Counter(tuple(r) for r in jobs.sync_dim_products(spark, folder).collect())
    assert restarted == straight


def test_rerun_is_noop(spark, tables):
    folder, _ = tables
    rows = jobs.incremental_load_rerun_noop(spark, folder).collect()
    assert len(rows) == 4 and all(r.rows_changed == 0 for r in rows)


def test_integrity_of_replayed_history(spark, tables):
    folder, _ = tables
    rows = jobs.dimension_integrity_check(spark, folder).collect()
    assert len(rows) == 8 and all(r.violations == 0 for r in rows)
