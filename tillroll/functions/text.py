"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace removed at both ends of keys and texts: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip(col: str | Column) -> Column:
    """Remove leading and trailing whitespace, tabs and line breaks included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def strip_upper(col: str | Column) -> Column:
    return F.upper(strip(col))
