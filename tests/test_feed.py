"""Feed merge idempotence and legacy-export parsing on hand-made lines."""

from __future__ import annotations

from datetime import datetime

from tillroll.operators import legacy
from tillroll.sources import tables


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_legacy_lines_are_split_checked_and_typed(spark):
    # made-up export lines covering each check
    text = [
        ("f1", 1, "﻿" + legacy.HEADER),
        ("f1", 2, '536365,85123A,"WHITE ""HEART"", HOLDER",6,2022-12-01 08:26:00,2.55,17850.0,United Kingdom'),
        ("f1", 3, ""),
        ("f1", 4, legacy.HEADER),
        ("f1", 5, "536366,22633,,6,2022-12-01 08:28:00,1.85,,United Kingdom"),
        ("f1", 6, "536367,22633,X,12a,2022-12-01 08:28:00,1.85,,France"),
        ("f1", 7, "536368,22633,X,1,01/12/2022 08:28,1.85,,France"),
        ("f1", 8, "536369,22633,X,1,2022-12-01 08:28:00,abc,,France"),
        ("f1", 9, "536370,22633,X,1,2022-12-01 08:28:00,1.0,N/A,France"),
        ("f1", 10, "536371,22633,X,1,2022-12-01 08:28:00,1.0"),
        ("f1", 11, "536372,22633,X,1,2022-13-01 08:28:00,1.0,,France"),
    ]
    df = spark.createDataFrame(text, tables.SCHEMAS["export_text"])
    classified = legacy.classify(df)
    good = {r["line_no"]: r for r in legacy.parsed_lines(classified).collect()}
    assert sorted(good) == [2, 5]
    assert good[2]["description"] == 'WHITE "HEART", HOLDER'
    assert good[2]["customer_id"] == 17850 and good[2]["quantity"] == 6
    assert good[2]["invoice_date"] == datetime(2022, 12, 1, 8, 26)
    assert good[5]["description"] is None and good[5]["customer_id"] is None
    bad = {r["line_no"]: r["reason"] for r in legacy.rejects(classified).collect()}
    assert bad == {6: "quantity", 7: "invoice_date", 8: "price", 9: "customer_id", 10: "field_count", 11: "invoice_date"}
