"""Exact sums of money.

Line totals are rounded to cents, so summing them as decimal(18,2) is exact
and independent of the order in which partitions are combined; the result is
cast back to double for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(18,2)")).cast("double")
