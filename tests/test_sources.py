"""Typed sources and sinks: CSV scan, table writes, the staleness check of segments."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tillroll.plans import model, rfm
from tillroll.sources import tables
from tillroll.sources.sinks import MissingTablesError, read_table, require_tables, save_table


def test_csv_scan_uses_fixed_types(spark, tmp_path):
    # made-up extract lines
    (tmp_path / "a.csv").write_text(
        ",".join(tables.CSV_HEADER) + "\n"
        '536365,85123A,"WHITE, HEART",6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom\n'
        "536366,22633,,6,2010-12-01 08:28:00,1.85,,France\n"
    )
    rows = {r["invoice"]: r for r in tables.read_retail_csv(spark, str(tmp_path)).collect()}
    assert rows["536365"]["description"] == "WHITE, HEART"
    assert rows["536365"]["customer_id"] == 17850
    assert rows["536365"]["invoice_date"] == datetime(2010, 12, 1, 8, 26)
    assert rows["536366"]["customer_id"] is None


def test_a_run_reads_only_its_own_tables(spark, tmp_path):
    mine, other = str(tmp_path / "mine"), str(tmp_path / "other")
    save_table(spark.range(3), other, "absent_table")
    save_table(spark.range(3), mine, "present_table")
    require_tables(spark, mine, ["present_table"])
    with pytest.raises(MissingTablesError, match="absent_table"):
        require_tables(spark, mine, ["present_table", "absent_table"])
    with pytest.raises(MissingTablesError, match="present_table"):
        read_table(spark, str(tmp_path / "empty"), "present_table")


def test_a_replaced_table_stays_readable_for_its_readers(spark, tmp_path):
    out = str(tmp_path)
    old = save_table(spark.range(3), out, "numbers")
    save_table(old.where("id > 0"), out, "numbers")
    assert read_table(spark, out, "numbers").count() == 2 and old.count() == 3


def test_stale_segment_table_is_refused(spark, tmp_path):
    out, end = str(tmp_path), date(2024, 1, 31)
    clean = spark.createDataFrame([(1, end), (2, end), (2, end)], "customer_id BIGINT, invoice_day DATE")
    save_table(clean.distinct().withColumnRenamed("invoice_day", "reference_date"), out, "customer_segments")
    assert rfm.load_segments(spark, out, clean).count() == 2
    for newer in ((2, date(2024, 2, 29)), (3, end)):
        with pytest.raises(rfm.StaleSegmentsError):
            model.refresh_scores(clean.union(spark.createDataFrame([newer], clean.schema)), out)
