"""Type-2 sync on small made-up snapshots, in both end-date modes."""

import pytest
from pyspark.sql import functions as F

from starload.operators import scd2
from starload.specs import INCREMENTAL, DimensionSpec

SPEC = DimensionSpec("Dim", ("id",), ("name",), "key")
SCHEMA = "key long, id int, name string, StartDate int, EndDate int, IsCurrent int"

# Three made-up snapshots of (id, name).
RUNS = [
    (19960101, [(1, "Tea"), (2, "Jam"), (3, "Oil"), (4, None)]),
    (19970101, [(1, "Tea"), (2, "Fig jam"), (4, None), (5, "Rye")]),
    (19980101, [(1, "Tea"), (2, "Jam"), (3, "Oil"), (4, "Salt")]),
]

EXPECTED = {  # key: (id, name, start, end, end with restamp, current)
    1: (1, "Tea", 19960101, None, None, 1),
    2: (2, "Jam", 19960101, 19970101, 19980101, 0),
    3: (3, "Oil", 19960101, 19970101, 19980101, 0),
    4: (4, None, 19960101, 19980101, 19980101, 0),
    5: (2, "Fig jam", 19970101, 19980101, 19980101, 0),
    6: (5, "Rye", 19970101, 19980101, 19980101, 0),
    7: (2, "Jam", 19980101, None, None, 1),
    8: (3, "Oil", 19980101, None, None, 1),
    9: (4, "Salt", 19980101, None, None, 1),
}


def _replay(spark, restamp, spec=SPEC, runs=RUNS):
    dim = spark.createDataFrame([], SCHEMA)
    for run_key, rows in runs:
        src = spark.createDataFrame(rows, "id int, name string")
        dim = _materialize(spark, scd2.scd2_sync(dim, src, spec, INCREMENTAL, run_key, restamp_history=restamp))
    return {r.key: r for r in dim.collect()}


def _materialize(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


@pytest.mark.parametrize("restamp", [False, True])
def test_three_snapshot_history(spark, restamp):
    got = _replay(spark, restamp)
    assert set(got) == set(EXPECTED)
    for key, (i, name, start, end, end_restamp, cur) in EXPECTED.items():
        r = got[key]
        assert (r.id, r.name, r.StartDate, r.EndDate, r.IsCurrent) == (
            i, name, start, end_restamp if restamp else end, cur), key


def test_repeat_snapshot_changes_nothing(spark):
    runs = RUNS + [(19990101, RUNS[-1][1])]
    again = _replay(spark, False, runs=runs)
    once = _replay(spark, False)
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in once.items()}


def test_rejected_keys_are_left_untouched(spark):
    dim = spark.createDataFrame([(1, 1, "Tea", 19960101, None, 1), (2, 2, "Jam", 19960101, None, 1)], SCHEMA)
    src = spark.createDataFrame([(1, "Tea")], "id int, name string")
    rejected = spark.createDataFrame([(2,)], "id int")
    out = {r.key: r for r in scd2.scd2_sync(dim, src, SPEC, INCREMENTAL, 19970101, rejected).collect()}
    assert out[2].IsCurrent == 1 and out[2].EndDate is None and len(out) == 2


def test_case_insensitive_compare_keeps_first_values(spark):
    spec = SPEC.ignoring_case("name")
    runs = [(19960101, [(1, "Tea"), (2, "Jam")]), (19970101, [(1, "TEA  "), (2, "Jam!")])]
    got = _replay(spark, False, spec=spec, runs=runs)
    assert sorted((r.id, r.name, r.IsCurrent) for r in got.values()) == [
        (1, "Tea", 1), (2, "Jam", 0), (2, "Jam!", 1)]


def test_one_join_sync_equals_three_statements(spark):
    dim = spark.createDataFrame([], SCHEMA)
    for run_key, rows in RUNS:
        src = spark.createDataFrame(rows, "id int, name string")
        one = _materialize(spark, scd2.scd2_sync(dim, src, SPEC, INCREMENTAL, run_key))
        a = scd2.scd2_expire_changed(dim, src, SPEC, INCREMENTAL, run_key)
        b = _materialize(spark, scd2.scd2_insert_versions(a, src, SPEC, INCREMENTAL, run_key))
        c = scd2.scd2_expire_deleted(b, src, SPEC, INCREMENTAL, run_key)
        assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, c.collect()), key=str)
        dim = one


def test_except_operators_are_set_differences(spark):
    src = spark.createDataFrame([(1, "Tea"), (1, "Tea"), (2, None), (3, "Oil")], "id int, name string")
    cur = spark.createDataFrame([(1, "Tea"), (2, None), (4, "Salt")], "id int, name string")
    assert sorted(map(tuple, scd2.except_new_or_changed(src, cur, ["id", "name"]).collect())) == [(3, "Oil")]
    assert sorted(map(tuple, scd2.except_deleted(cur, src, ["id", "name"]).collect())) == [(4, "Salt")]


def test_update_where_in_hits_every_version_once(spark):
    dim = spark.createDataFrame([(1, 1, "a", 1, 2, 0), (2, 1, "b", 2, None, 1), (3, 2, "c", 1, None, 1)], SCHEMA)
    keys = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    out = scd2.update_where_in(dim, keys, ["id"], {"EndDate": F.lit(9), "IsCurrent": F.lit(0)})
    assert sorted((r.key, r.EndDate, r.IsCurrent) for r in out.collect()) == [(1, 9, 0), (2, 9, 0), (3, None, 1)]


def test_flag_convention_mismatch_raises(spark):
    dim = spark.createDataFrame([], "key long, id int, name string, StartDate int, EndDate int, IsCurrent string")
    src = spark.createDataFrame([(1, "Tea")], "id int, name string")
    with pytest.raises(TypeError):
        scd2.scd2_sync(dim, src, SPEC, INCREMENTAL, 19960101)


def test_list_versions_positions(spark):
    dim = spark.createDataFrame([(3, 2, "c", 1, None, 1), (1, 1, "a", 1, 2, 0), (2, 1, "b", 2, None, 1)], SCHEMA)
    got = [(r.position, r.key) for r in scd2.list_versions(dim, SPEC).collect()]
    assert sorted(got) == [(1, 1), (2, 2), (3, 3)]
