import datetime as dt

import pytest

from starload.sources import extracts as ex
from starload.sources.schemas import SOURCE_SCHEMAS


def test_declared_schema_is_checked(spark, tmp_path):
    bad = spark.createDataFrame([(dt.date(2000, 7, 1), "12", "x", 1)],
                                "extract_date date, product_id string, product_name string, category_id int")
    bad.write.parquet(str(tmp_path / "product_extracts.parquet"))
    with pytest.raises(ex.SchemaMismatchError):
        ex.read_source(spark, str(tmp_path), "product_extracts")


def test_loadable_and_rejected_keys(spark):
    d = dt.date(2000, 7, 1)
    rows = [  # made-up rows: a repeat, a conflict, a null key
        (d, 1, "Tea", 1), (d, 1, "Tea", 1), (d, 2, "Jam", 1), (d, 2, "Jam", 2), (d, None, "Oil", 1), (d, 3, None, None),
    ]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["product_extracts"])
    ok = sorted(map(tuple, ex.loadable_rows(ex.at_extract(df, d), ("product_id",)).collect()), key=str)
    assert ok == sorted([(1, "Tea", 1), (3, None, None)], key=str)
    assert [r.product_id for r in ex.rejected_keys(df, ("product_id",)).collect()] == [2]
    report = {(r.business_key, r.reason): r.rows
              for r in ex.quarantine_report({"product_extracts": df}).collect()}
    assert report == {("2", "conflicting_key"): 2, (None, "null_key"): 1}


def test_stored_profile_equals_the_full_one_and_keeps_single_rows_in_place(spark, tmp_path):
    rows = [(1, 1, 5), (1, 2, 6), (1, 2, 6), (2, 1, 7), (2, 1, 8), (2, 1, 8), (3, None, 1), (3, None, 1), (3, None, 2), (None, 4, 3)]
    df, keys = spark.createDataFrame(rows, "a int, b int, n int"), ("a", "b")
    stored = ex.stored_key_profile(df, keys, str(tmp_path))
    full = ex.key_profile(df, keys)
    plain = lambda p: sorted(((r.a, r.b, r[ex.VARIANTS], r[ex.ROWS], r.n if r[ex.VARIANTS] == 1 else None) for r in p.collect()), key=str)
    assert plain(stored) == plain(full)
    written = spark.read.parquet(f"{tmp_path}/profile")
    assert sorted(((r.a, r.b) for r in written.collect()), key=str) == [(1, 2), (2, 1), (3, None), (None, 4)]
