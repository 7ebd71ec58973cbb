"""Churn features: windows that overlap, products and invoices that occur in several, and the rows moved for them."""

from __future__ import annotations

from datetime import date, timedelta

from tillroll.operators import rfm, snapshots
from tillroll.params import DEFAULT
from tillroll.plans import model


def test_distinct_counts_hold_for_more_windows_than_one_mark_has(spark):
    first = date(2020, 1, 1)
    bought = [(1, f"P{i % 7}", first + timedelta(days=i)) for i in range(0, 200, 3)]
    rows = spark.createDataFrame(bought, "customer_id LONG, stock_code STRING, invoice_day DATE")
    points = [first + timedelta(days=2 * i) for i in range(70)]
    snaps = snapshots.numbered_snapshots(spark.createDataFrame([(p,) for p in points], "snapshot DATE"))
    days = snapshots.window_days(snaps, 10, 4)
    got = {r["snapshot"]: (r["n"], r["n_recent"]) for r in snapshots.distinct_counts(rows, "stock_code", days, snaps).collect()}

    def seen(point: date, length: int) -> int:
        return len({code for _, code, day in bought if point - timedelta(days=length) < day <= point})

    assert got == {p: (seen(p, 10), seen(p, 4)) for p in points}


def test_lines_are_not_repeated_per_window_and_count(spark, capsys):
    schema = "customer_id LONG, invoice STRING, stock_code STRING, invoice_day DATE, total_price DOUBLE, country STRING"
    lines = spark.createDataFrame([(1, "1", "P", date(2020, 5, 1), 2.0, "France")], schema)
    invoices = rfm.invoice_days(lines)
    running, end = rfm.running_days(rfm.customer_days(invoices)), rfm.end_day(lines)
    countries = lines.select("customer_id", "country")
    dates = snapshots.model_snapshots(end, DEFAULT)
    features = snapshots.snapshot_features(lines, invoices, running, countries, dates, end, DEFAULT)
    features.explain()
    assert "Expand" not in capsys.readouterr().out
    assert [(r["frequency"], r["n_products"], r["monetary"]) for r in features.collect()] == [(1, 1, 2.0)]


def test_churn_by_country_cleans_the_lines_once(spark, sf0001, monkeypatch):
    calls, clean_table = [], model.clean_table
    monkeypatch.setattr(model, "clean_table", lambda *args: calls.append(args) or clean_table(*args))
    assert model.churn_rate_by_country(spark, sf0001).count() > 0
    assert len(calls) == 1
