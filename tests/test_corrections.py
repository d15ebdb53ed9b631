"""Late and withdrawn extracts: the history must be what loading in date order gives, whatever happened when."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starload.operators.scd2 import revise_history
from starload.plans import corrections
from starload.plans.loads import IncrementalOptions, _Run, replay_loads, sync_dimension
from starload.functions.columns import key_of_date
from starload.plans.star import Snapshot
from starload.sources.extracts import extract_dates, read_sources
from starload.sources.warehouse import Warehouse
from starload.specs import INCREMENTAL, DimensionSpec
from tests import model

SPEC = DimensionSpec("Dim", ("id",), ("name",), "key")
DIM = "key long, id int, name string, StartDate int, EndDate int, IsCurrent int"


def _versions(dim):
    """All versions without their surrogate keys, which depend on the landing order."""
    return Counter(tuple(r)[1:] for r in dim.collect())


def _apply(wh, sources, which, d):
    applied = wh.applied_extracts(which)
    run = _Run(wh, f"{which}-{d}", d)
    if applied and d < applied[-1]:
        corrections.revise_dimension(run, sources, which, d)
    else:
        sync_dimension(run, Snapshot(sources, d), which, IncrementalOptions(), key_of_date(d))
    run.publish()


@pytest.mark.parametrize("which,name", [("DimProducts", "products"), ("DimCustomers", "customers")])
def test_every_landing_order_gives_one_history(spark, data_dir, which, name):
    sources = read_sources(spark, f"{data_dir}/odd")
    expected = Counter()
    for row, n in model.as_rows(model.replay(model.load(f"{data_dir}/odd"), name)).items():
        expected[row[1:]] += n
    for order in permutations(extract_dates(sources["product_extracts"])):
        wh = Warehouse.create(spark)
        for d in order:
            _apply(wh, sources, which, d)
        dim = wh.read(which)
        assert _versions(dim) == expected, order
        assert dim.select(dim.columns[0]).distinct().count() == sum(expected.values())
    _apply(wh, sources, which, order[1])  # a late extract that is already there
    assert Counter(map(tuple, wh.read(which).collect())) == Counter(map(tuple, dim.collect()))


def test_cut_moved_and_joined_versions_keep_their_keys(spark):
    dim = spark.createDataFrame([
        (1, 1, "a", 10, None, 1), (2, 2, "a", 10, 30, 0), (3, 2, "b", 30, None, 1), (4, 3, "a", 10, None, 1),
        (5, 4, "a", 10, 20, 0), (6, 4, "b", 20, 30, 0), (7, 4, "a", 30, None, 1), (8, 6, "x", 30, None, 1)], DIM)
    said = spark.createDataFrame([
        (1, "b", True, 30), (2, "b", True, 30), (3, None, False, None), (4, "a", True, 30), (5, "n", True, 40), (6, None, False, 30)],
        "id int, name string, _exists boolean, _until int")
    once = revise_history(dim, said, SPEC, INCREMENTAL, 20)
    got = sorted(map(tuple, once.collect()))
    assert got == [
        (1, 1, "a", 10, 20, 0),  # cut in two by another value ...
        (2, 2, "a", 10, 20, 0),
        (3, 2, "b", 20, None, 1),  # starts earlier than was known
        (4, 3, "a", 10, 20, 0),  # gone from then on
        (5, 4, "a", 10, None, 1),  # an interruption taken back joins both sides
        (8, 6, "x", 30, None, 1),
        (9, 1, "b", 20, 30, 0), (10, 1, "a", 30, None, 1),  # ... so these are new
        (11, 5, "n", 20, 40, 0)]
    again = revise_history(spark.createDataFrame(got, DIM), said, SPEC, INCREMENTAL, 20)
    assert sorted(map(tuple, again.collect())) == got


def test_withdrawn_extract_leaves_no_trace(spark, data_dir):
    sources = read_sources(spark, f"{data_dir}/odd")
    dates = extract_dates(sources["product_extracts"])
    wh = Warehouse.create(spark)
    replay_loads(wh, sources, None)
    before = {t: _versions(wh.read(t)) for t in ("DimProducts", "DimCustomers")}
    for gone in (dates[1], dates[-1]):
        assert corrections.revise_extract(wh, sources, gone, withdraw=True)
        rest, plain = {t: df.where(F.col("extract_date") != F.lit(gone)) for t, df in sources.items()}, Warehouse.create(spark)
        replay_loads(plain, rest, None)
        for t in before:
            assert _versions(wh.read(t)) == _versions(plain.read(t)), (gone, t)
        assert _named_facts(wh) == _named_facts(plain)
        assert not corrections.revise_extract(wh, sources, gone, withdraw=True)
        assert corrections.revise_extract(wh, sources, gone)  # loaded once more, late or last
        assert {t: _versions(wh.read(t)) for t in before} == before


def _named_facts(wh):
    facts = wh.read("FactOrders").join(wh.read("DimProducts").select("ProductKey", "ProductID"), "ProductKey", "left")
    facts = facts.join(wh.read("DimCustomers").select("CustomerKey", "CustomerID"), "CustomerKey", "left")
    return Counter(map(tuple, facts.drop("ProductKey", "CustomerKey").collect()))
