"""Report queries write their tables and check them."""

from __future__ import annotations

import tempfile

import pytest

from tillroll.operators import reports
from tillroll.plans import star


@pytest.mark.parametrize("name", ["monthly_overview", "cohort_retention"])
def test_written_as_csv(spark, sf0001, name):
    out = tempfile.mkdtemp(prefix="report-")
    rows = getattr(star, name)(spark, sf0001, out)
    written = spark.read.option("header", True).csv(f"{out}/{name}")
    assert written.columns == rows.columns and written.count() == rows.count() > 0


def test_month_zero_below_all_customers_fails(spark):
    bad = spark.createDataFrame([("2023-01", 0, 99.0)], "cohort_month string, month_index int, retention_pct double")
    with pytest.raises(reports.CohortInvariantError):
        reports.assert_cohort_month0(bad)
