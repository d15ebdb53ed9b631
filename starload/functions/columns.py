"""Column expressions used by the loaders.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_text(c: ColumnOrName, n: int) -> Column:
    """Text of at most ``n`` characters, as a cast to ``nVarchar(n)`` cuts it.

    Counts Unicode code points; keeps blanks, case and nulls.
    """
    return left_text(_col(c).cast("string"), n)


def left_text(c: ColumnOrName, n: int) -> Column:
    """The first ``n`` characters of a text."""
    return F.left(_col(c), F.lit(n))


def round_half_away(c: ColumnOrName, scale: int) -> Column:
    """Decimal rounding half away from zero (1.005 -> 1.01, -2.675 -> -2.68)."""
    return F.round(_col(c), scale)


def fits_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """True when an already rounded value fits ``decimal(precision, scale)``.

    Null counts as fitting.
    """
    bound = 10 ** (precision - scale) - 10 ** (-scale)
    return F.coalesce(F.abs(_col(c)) <= F.lit(bound).cast(DecimalType(38, scale)), F.lit(True))


def cast_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` and cast; overflow raises in ANSI mode."""
    return round_half_away(c, scale).cast(DecimalType(precision, scale))


def cast_int(c: ColumnOrName) -> Column:
    """Number or digit text to int, truncating toward zero."""
    return _col(c).cast("int")


def date_key(c: ColumnOrName) -> Column:
    """The calendar key ``yyyyMMdd`` as an int; time of day is ignored."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_of_date(d: dt.date) -> int:
    """``date_key`` for a Python date."""
    return d.year * 10000 + d.month * 100 + d.day


def us_date_text(c: ColumnOrName) -> Column:
    """US date text ``MM-dd-yyyy``."""
    return F.date_format(_col(c), "MM-dd-yyyy")


def date_name(c: ColumnOrName, part: str) -> Column:
    """Full English name of a date part: weekday, month, quarter or year."""
    d = _col(c)
    if part == "weekday":
        return F.date_format(d, "EEEE")
    if part == "month":
        return F.date_format(d, "MMMM")
    if part == "quarter":
        return F.quarter(d).cast("string")
    if part == "year":
        return F.year(d).cast("string")
    raise ValueError(f"unknown date part {part!r}")


def date_year(c: ColumnOrName) -> Column:
    return F.year(_col(c))


def concat_text(*cols: ColumnOrName) -> Column:
    """String concatenation that is null when any part is null."""
    return F.concat(*[_col(c).cast("string") for c in cols])


def add_days(c: ColumnOrName, n: int | Column) -> Column:
    return F.date_add(_col(c), n)


def parse_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A calendar bound: a date, ISO ``yyyy-MM-dd`` text or US ``MM/dd/yyyy`` text.

    Raises ``ValueError`` on text that is no valid date, such as ``13/01/1990``.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if "/" in text:
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    return dt.date.fromisoformat(text)


def normalized_text(c: ColumnOrName) -> Column:
    """Text folded for comparison that ignores case and trailing blanks.

    Letters are lower-cased one by one with the Unicode case mapping; only
    trailing spaces are removed, so leading blanks and accents still count.
    (A full case folding would also equate the sharp s with "ss".)
    """
    return F.lower(F.rtrim(_col(c)))
