"""Service codes are found whatever the size of their table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning

LINES = ["POST", "C00007", "C19999", "C20000", "gift_10", "xgift_10", "48120B", None]


def marked(spark, codes):
    lines = spark.createDataFrame([(c,) for c in LINES], "stock_code string")
    return {r["stock_code"]: r["is_service"] for r in cleaning.mark_service_codes(lines, codes).collect()}


@pytest.mark.parametrize("patterns", [["gift_[0-9]+", "PO|POST"], []])
def test_many_codes_and_patterns(spark, patterns):
    exact = spark.range(20_000).select(F.format_string("C%05d", "id").alias("code"), F.lit("exact").alias("match_kind"))
    rules = spark.createDataFrame([(p, "pattern") for p in patterns] + [("C00007", "exact"), (None, "exact"), (None, "pattern")], "code string, match_kind string")
    found = marked(spark, exact.union(rules))
    assert found == {"POST": bool(patterns), "C00007": True, "C19999": True, "C20000": False,
                     "gift_10": bool(patterns), "xgift_10": False, "48120B": False, None: None}
