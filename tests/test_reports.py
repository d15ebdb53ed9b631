"""Reports on a small loaded star, and the comparison of two."""

import datetime as dt
from decimal import Decimal

import pytest

from starload.functions.calendar import fill_dim_dates
from starload.operators.keys import with_unknown_key
from starload.plans import jobs, reports
from starload.plans.loads import _Run
from starload.plans.star import CUSTOMERS, PRODUCTS
from starload.sources.warehouse import Warehouse


def warehouse(spark, products, customers, facts):
    """A star with made-up members ``(key, id, name)`` and facts ``(order, customer key, date key, product key, price, quantity)``."""
    wh = Warehouse.create(spark)
    run = _Run(wh, "test", dt.date(2000, 7, 1))
    run.stage("DimProducts", spark.createDataFrame(
        [(k, i, "p", 1, name, 19980701, None, 1) for k, i, name in products], wh.schemas["DimProducts"]))
    run.stage("DimCustomers", spark.createDataFrame(
        [(k, i, "c", "x", name, 19980701, None, 1) for k, i, name in customers], wh.schemas["DimCustomers"]))
    run.stage("DimDates", fill_dim_dates(spark))
    run.stage("FactOrders", spark.createDataFrame([(*f[:4], Decimal(f[4]), f[5]) for f in facts], wh.schemas["FactOrders"]))
    run.publish()
    return wh


@pytest.fixture(scope="module")
def star(spark):
    return warehouse(spark, [(1, 10, "tea"), (2, 11, None), (3, 10, "tea"), (4, 12, "ham")], [(1, "A", "UK"), (2, "B", None), (3, "A", "UK")],
                     [(1, 1, 19950105, 1, "2.50", 2), (1, 1, 19950105, 2, "1.00", 1), (2, 3, 19950120, 3, "3.00", 1), (3, 2, 19950601, 4, "4.00", None)])


def moved(df):
    """The exchanges of a plan."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_monthly_sales_name_their_groups_without_moving_facts_to_the_dimensions(star):
    sales = jobs.monthly_sales(star)
    assert not [x for x in moved(sales) if "ProductKey" in x or "CustomerKey" in x]
    assert {(r.MonthKey, r.ProductCategoryName, r.CustomerCountry, r.orders, r.order_lines, r.quantity, r.sales) for r in sales.collect()} == {
        (199501, "tea", "UK", 2, 2, 3, Decimal("8.00")), (199501, None, "UK", 1, 1, 1, Decimal("1.00")), (199506, "ham", None, 1, 1, None, None)}


def test_versions_of_a_customer_count_as_one_without_moving_facts(star):
    facts = reports.facts_by_customer(star)
    assert {(r.OrderID, r.Customer) for r in facts.collect()} == {(1, 1), (2, 1), (3, 2)}
    assert not [x for x in moved(facts) if "CustomerKey" in x]


def test_warehouses_are_compared_by_business_keys(spark, star):
    other = warehouse(spark, [(1, 11, None), (2, 10, "tea")], [(1, "B", None), (2, "A", "UK")],
                      [(1, 2, 19950105, 2, "2.50", 2), (1, 1, 19950105, 1, "1.00", 1), (4, 2, 19950105, 2, "1.00", 1)])
    found = reports.compare_warehouses(other, star)
    assert not [x for x in moved(found) if "ProductKey" in x or "CustomerKey" in x]
    assert {tuple(r) for r in found.collect()} == {
        (1, 11, "changed", True, True), (4, 10, "only_reload", True, True), (2, 10, "only_incremental", True, True), (3, 12, "only_incremental", False, True)}


def test_unknown_members_are_found_without_moving_rows(spark, star):
    lines = spark.createDataFrame([(1, 10), (2, 13), (3, 75)], "order_id long, product_id long")
    unknown = with_unknown_key(lines, star.read("DimProducts"), PRODUCTS, "product_id")
    assert {tuple(r) for r in unknown.collect()} == {(2, 13), (3, 75)}
    assert not moved(unknown)
    texts = spark.createDataFrame([(1, "A"), (2, "Z")], "order_id long, customer_id string")
    assert {r.order_id for r in with_unknown_key(texts, star.read("DimCustomers"), CUSTOMERS, "customer_id").collect()} == {2}
