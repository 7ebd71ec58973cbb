"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tillroll.plans import common, star


def test_approx_distinct_within_bounds(spark, sf001):
    clean = common.clean_lines(spark, sf001)
    exact = {
        r["month"]: r
        for r in clean.groupBy(F.trunc("invoice_day", "MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice").alias("i"))
        .collect()
    }
    got = star.approx_distinct_customers_by_month(spark, sf001).collect()
    assert {r["month"] for r in got} == set(exact)
    errs = []
    for r in got:
        e = exact[r["month"]]
        errs += [abs(r["customers_approx"] - e["c"]) / e["c"], abs(r["invoices_approx"] - e["i"]) / e["i"]]
    assert max(errs) <= 0.10
    assert sum(x <= 0.05 for x in errs) >= 0.95 * len(errs)


def test_approx_top_products_bounds(spark, sf001):
    clean = common.clean_lines(spark, sf001)
    n = clean.count()
    true = {r["stock_code"]: r["c"] for r in clean.groupBy("stock_code").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["stock_code"]: r["estimated_lines"] for r in star.approx_top_products(spark, sf001).collect()}
    assert len(got) <= 50
    for code, c in true.items():
        if c > n / 50:
            assert code in got
    for code, est in got.items():
        assert abs(est - true[code]) <= 0.001 * n


def test_list_overlap_main_row_equals_its_size(spark, sf0001):
    from tillroll.plans import model

    rows = {r["horizon"]: r for r in model.list_overlap(spark, sf0001).collect()}
    assert set(rows) == {60, 90, 120}
    assert rows[90]["overlap"] == rows[90]["list_size"]
    for r in rows.values():
        assert 0 <= r["overlap"] <= r["list_size"] <= 500
