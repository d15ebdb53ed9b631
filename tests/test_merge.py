"""Three-way merge on small made-up fact rows."""

import pytest
from pyspark.sql import functions as F

from starload.operators import merge as mg

SCHEMA = "OrderID long, ProductKey long, Quantity int"
TARGET = [(10, 1, 5), (10, 2, 3), (11, 1, 7), (13, 1, 9)]
SOURCE = [(10, 1, 5), (10, 2, 4), (12, 1, 2), (12, 3, 6), (13, 1, None)]


def test_actions_per_key(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    got = {(r.OrderID, r.ProductKey): (r.Quantity, r.action)
           for r in mg.merge_actions(t, s, ["OrderID", "ProductKey"]).collect()}
    assert got == {
        (10, 1): (5, "unchanged"), (10, 2): (4, "update"), (11, 1): (7, "delete"),
        (12, 1): (2, "insert"), (12, 3): (6, "insert"), (13, 1): (None, "update"),
    }
    merged = mg.merged_table(mg.merge_actions(t, s, ["OrderID", "ProductKey"]), ["OrderID", "ProductKey", "Quantity"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(SOURCE, key=str)


def test_branches(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    on = ["OrderID", "ProductKey"]
    assert sorted(map(tuple, mg.merge_insert(t, s, on).collect())) == [(12, 1, 2), (12, 3, 6)]
    assert sorted(map(tuple, mg.merge_delete(t, s, on).collect())) == [(11, 1, 7)]
    upd = {(r.OrderID, r.ProductKey): (r.Quantity, r.changed) for r in mg.merge_update(t, s, on).collect()}
    assert upd == {(10, 1): (5, False), (10, 2): (4, True), (13, 1): (None, True)}


def test_order_number_match_conflicts(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    conflicts = {r.OrderID: r.source_rows for r in mg.merge_conflicts(t, s, ["OrderID"]).collect()}
    assert conflicts == {10: 2}
    with pytest.raises(mg.MergeConflictError):
        mg.merge_actions(t, s, ["OrderID"])


def test_one_source_row_updates_every_target_row_of_its_order(spark):
    t = spark.createDataFrame([(20, 1, 1), (20, 2, 2)], SCHEMA)
    s = spark.createDataFrame([(20, 3, 9)], SCHEMA)
    rows = mg.merge_actions(t, s, ["OrderID"]).collect()
    assert sorted((r.ProductKey, r.Quantity, r.action) for r in rows) == [(3, 9, "update"), (3, 9, "update")]


def test_changed_rows_count_copies_on_both_sides(spark):
    a = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (2, 1, None), (3, 1, 3)], SCHEMA)
    b = spark.createDataFrame([(1, 1, 5), (2, 1, None), (3, 1, 4)], SCHEMA)
    assert mg.rows_changed(a, b) == a.exceptAll(b).count() + b.exceptAll(a).count() == 3
    assert mg.rows_changed(a, a) == 0


def test_changes_are_applied_part_by_part(spark, tmp_path):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    on = ["OrderID", "ProductKey"]
    mg.row_changes(t, s, on).where("action != 'unchanged'").write.parquet(str(tmp_path / "changes"))
    changes = spark.read.parquet(str(tmp_path / "changes"))
    after = mg.apply_changes(t, changes, on, "part", lambda side: F.coalesce(F.col(f"Quantity{side}"), F.lit(0)) % 2)
    assert sorted(map(tuple, after.drop("part").collect()), key=str) == sorted(SOURCE, key=str)
    assert all(r.part == (r.Quantity or 0) % 2 for r in after.collect())
    assert after._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("rangepartitioning") == 1


def test_a_joined_source_is_not_shuffled_again(spark):
    """Only the target is shuffled for the comparison; the source lies by order since its join."""
    on, limit = ["OrderID", "ProductKey"], "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
        orders = spark.createDataFrame([(n, n % 2) for n in range(10, 14)], "OrderID long, Customer int")
        changes = mg.row_changes(t.join(orders, "OrderID"), s.join(orders, "OrderID"), on)
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Union") < plan.index("Exchange") and plan.count("Exchange") == 4
        got = {(r.OrderID, r.ProductKey): (r.action, r.QuantityBefore, r.QuantityAfter) for r in changes.collect()}
    finally:
        spark.conf.set(limit, before)
    assert got == {
        (10, 1): ("unchanged", 5, 5), (10, 2): ("update", 3, 4), (11, 1): ("delete", 7, None),
        (12, 1): ("insert", None, 2), (12, 3): ("insert", None, 6), (13, 1): ("update", 9, None),
    }
