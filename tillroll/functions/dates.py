"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: str | Column) -> Column:
    """yyyyMMdd as an integer."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month_key(col: str | Column) -> Column:
    """yyyyMM as an integer."""
    d = _c(col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "MM")


def month_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-month difference: month boundaries crossed, not whole months elapsed."""
    a, b = _c(earlier), _c(later)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def day_of_week_sunday0(col: str | Column) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(_c(col)) - 1).cast("int")
