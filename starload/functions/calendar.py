"""The calendar dimension: one generated row per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from starload.functions.columns import add_days, concat_text, date_key, date_name, date_year, parse_date, us_date_text

DIM_DATES_SCHEMA = StructType([
    StructField("DateKey", IntegerType()),
    StructField("USADateName", StringType()),
    StructField("MonthKey", IntegerType()),
    StructField("MonthName", StringType()),
    StructField("QuarterKey", IntegerType()),
    StructField("QuarterName", StringType()),
    StructField("YearKey", IntegerType()),
    StructField("YearName", StringType()),
])

# The default calendar bounds of the warehouse.
DEFAULT_START = "1990-01-01"
DEFAULT_END = "1999-12-31"


def run_date(spark: SparkSession, given: str | dt.date | None = None) -> dt.date:
    """The date of a load run: the given one, or else today in the session's time zone.

    A run asks once and hands the date on, so all its steps agree, also across midnight.
    """
    return parse_date(given) if given is not None else spark.range(1).select(F.current_date()).first()[0]


def calendar_days(start, end) -> int:
    """Number of days from ``start`` to ``end``, both included; 0 if reversed."""
    a, b = parse_date(start), parse_date(end)
    return max((b - a).days + 1, 0)


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``Date``.

    No rows when ``start`` is after ``end``.  Built from ``spark.range`` so
    the work is set-based and splits over tasks.
    """
    first: dt.date = parse_date(start)
    n = calendar_days(first, end)
    return spark.range(n).select(add_days(F.lit(first).cast(DateType()), F.col("id").cast("int")).alias("Date"))


def fill_dim_dates(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The calendar dimension's eight columns for every day in the bounds.

    For 1996-07-04: 19960704, 'Thursday, 07-04-1996', 199607,
    'July - 1996', 199603, 'Q3 - 1996', 1996, '1996'.
    """
    d = F.col("Date")
    year = date_year(d)
    return date_spine(spark, start, end).select(
        date_key(d).alias("DateKey"),
        concat_text(date_name(d, "weekday"), F.lit(", "), us_date_text(d)).alias("USADateName"),
        (year * 100 + F.month(d)).cast("int").alias("MonthKey"),
        concat_text(date_name(d, "month"), F.lit(" - "), date_name(d, "year")).alias("MonthName"),
        (year * 100 + F.quarter(d)).cast("int").alias("QuarterKey"),
        concat_text(F.lit("Q"), date_name(d, "quarter"), F.lit(" - "), date_name(d, "year")).alias("QuarterName"),
        year.cast("int").alias("YearKey"),
        date_name(d, "year").alias("YearName"),
    )
