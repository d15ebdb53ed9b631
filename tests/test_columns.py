import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.functions.calendar import calendar_days, date_spine, fill_dim_dates
from starload.functions.columns import (
    cast_decimal,
    cast_int,
    cast_text,
    date_key,
    fits_decimal,
    normalized_text,
    parse_date,
    round_half_away,
)


def test_calendar_golden_days(spark):
    rows = {r.DateKey: tuple(r) for r in fill_dim_dates(spark).collect()}
    assert len(rows) == 3652
    assert rows[19900101] == (19900101, "Monday, 01-01-1990", 199001, "January - 1990", 199001, "Q1 - 1990", 1990, "1990")
    assert rows[19920229] == (19920229, "Saturday, 02-29-1992", 199202, "February - 1992", 199201, "Q1 - 1992", 1992, "1992")
    assert rows[19991231] == (19991231, "Friday, 12-31-1999", 199912, "December - 1999", 199904, "Q4 - 1999", 1999, "1999")
    assert rows[19960704][1:] == ("Thursday, 07-04-1996", 199607, "July - 1996", 199603, "Q3 - 1996", 1996, "1996")


def test_date_spine_bounds(spark):
    assert date_spine(spark, "1996-07-04", "1996-07-04").count() == 1
    assert date_spine(spark, "1996-07-05", "1996-07-04").count() == 0
    assert calendar_days("12/31/1999", "2000-01-02") == 3
    assert fill_dim_dates(spark, "1990-01-01", "2000-12-31").count() == 4018


def test_parse_date_rejects_invalid():
    assert parse_date("12/31/1999") == dt.date(1999, 12, 31)
    with pytest.raises(ValueError):
        parse_date("13/01/1990")


def test_text_cut_keeps_exact_text(spark):
    long = "x" * 99 + "é" + "tail"  # made-up name longer than 100 characters
    df = spark.createDataFrame([(long,), ("  Tea ",), (None,), ("🙂" * 120,)], "s string")
    got = [r[0] for r in df.select(cast_text("s", 100)).collect()]
    assert got == ["x" * 99 + "é", "  Tea ", None, "🙂" * 100]


def test_decimal_rounding_and_fit(spark):
    df = spark.createDataFrame(
        [(Decimal("1.0050"),), (Decimal("2.6749"),), (Decimal("-2.6750"),), (Decimal("123456789.0000"),), (None,)],
        "p decimal(19,4)")
    rows = df.select(round_half_away("p", 2).alias("r"), fits_decimal(round_half_away("p", 2), 10, 2).alias("f")).collect()
    assert [r.r for r in rows] == [Decimal("1.01"), Decimal("2.67"), Decimal("-2.68"), Decimal("123456789.00"), None]
    assert [r.f for r in rows] == [True, True, True, False, True]
    ok = spark.createDataFrame([(Decimal("99999999.994"),)], "p decimal(19,4)")
    assert ok.select(cast_decimal("p", 10, 2)).first()[0] == Decimal("99999999.99")


def test_cast_int_truncates(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,)], "v double")
    assert [r[0] for r in df.select(cast_int("v")).collect()] == [2, -2]


def test_date_key_ignores_time(spark):
    df = spark.createDataFrame([(dt.datetime(1999, 12, 31, 23, 59),), (dt.datetime(2000, 1, 1),), (None,)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(date_key("t")).collect()] == [19991231, 20000101, None]


def test_normalized_text_folds_case_and_trailing_blanks(spark):
    df = spark.createDataFrame([("Tea", "TEA  "), ("Épicerie", "éPICERIE"), (" Tea", "Tea"), ("é", "e")],
                               "a string, b string")
    got = [r[0] for r in df.select(normalized_text("a") == normalized_text("b")).collect()]
    assert got == [True, True, False, False]
    assert df.where(F.lit(True)).count() == 4
