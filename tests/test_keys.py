from pyspark.sql import functions as F

from starload.operators.keys import add_mapped, assign_surrogate_keys, integer_map, key_versions, lookup_surrogate_key
from starload.specs import DimensionSpec

SPEC = DimensionSpec("Dim", ("id",), ("name",), "key")


def test_keys_follow_business_key_order_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5003).alias("id"), F.lit("x").alias("name"))
    keyed = assign_surrogate_keys(df.repartition(7), ["id"], "key", start_after=41)
    rows = keyed.select("id", "key").collect()
    expected = {bk: 42 + i for i, bk in enumerate(sorted(r.id for r in rows))}
    assert {r.id: r.key for r in rows} == expected


def test_keys_for_text_keys_use_code_point_order(spark):
    ids = ["k0", "K0", "K00", "é", "Z", "a"]  # made-up customer ids
    keyed = assign_surrogate_keys(spark.createDataFrame([(i,) for i in ids], "id string"), ["id"], "key")
    got = {r.id: r.key for r in keyed.collect()}
    assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(ids)


def test_empty_input_gets_no_keys(spark):
    empty = spark.createDataFrame([], "id long, name string")
    assert assign_surrogate_keys(empty, ["id"], "key", 10).count() == 0


def test_lookup_latest_and_all_versions(spark):
    # The version with key 5 was added late and closed before the newest one starts.
    rows = [(1, 10, "a", 1), (2, 10, "b", 3), (3, 10, "c", 4), (4, 11, "d", 1), (5, 10, "e", 2)]
    dim = spark.createDataFrame(rows, "key long, id long, name string, StartDate int")
    lines = spark.createDataFrame([(100, 10), (101, 11), (102, None), (103, 99)], "order_id long, pid long")
    latest = lookup_surrogate_key(lines, dim, SPEC, ["pid"], "latest").collect()
    assert sorted((r.order_id, r.key) for r in latest) == [(100, 3), (101, 4)]
    every = lookup_surrogate_key(lines, dim, SPEC, ["pid"], "all").collect()
    assert sorted((r.order_id, r.key) for r in every) == [(100, 1), (100, 2), (100, 3), (100, 5), (101, 4)]
    assert key_versions(dim, SPEC).count() == 2


def test_integer_map_finds_every_key_without_moving_rows(spark):
    keys = [-65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 5000, 2**40 + 63]
    dim = spark.createDataFrame([(k, i, v) for i, k in enumerate(keys) for v in (0, 1)], "id long, n int, version int")
    dim = dim.withColumn("value", F.col("n") * 10 + F.col("version"))
    numbers = integer_map(dim, "id", "value", F.col("version"))
    asked = spark.createDataFrame([(k,) for k in [*keys, 2, 65, 4999, 2**40, None]], "id long")
    found = add_mapped(asked, numbers, "id", "value")
    assert {r.id: r.value for r in found.collect()} == {k: 10 * i + 1 for i, k in enumerate(keys)} | dict.fromkeys([2, 65, 4999, 2**40, None])
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()


def test_integer_map_refuses_values_that_it_cannot_hold(spark):
    assert integer_map(spark.createDataFrame([(1, 2**31)], "id long, value long"), "id", "value", F.lit(1)) is None
    assert integer_map(spark.createDataFrame([(1, "a")], "id long, value string"), "id", "value", F.lit(1)) is None


def test_newest_keys_that_exceed_the_map_come_from_a_join(spark):
    dim = spark.createDataFrame([(2**31 + 1, 10, "a", 1), (2**31 + 2, 10, "b", 2)], "key long, id long, name string, StartDate int")
    lines = spark.createDataFrame([(100, 10), (101, 11)], "order_id long, pid long")
    assert [tuple(r) for r in lookup_surrogate_key(lines, dim, SPEC, ["pid"]).collect()] == [(100, 10, 2**31 + 2)]
