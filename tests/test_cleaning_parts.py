"""Lines are dealt to parts that grow in number with them, and a customer stays in one part unless it is large."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)


def test_parts_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_PART", 10)
    monkeypatch.setattr(cleaning, "LARGE_CUSTOMER", 50)
    # lines made up for the test: customer 1 has 200, the others 10 each; every tenth sale is cancelled
    owners = [1] * 200 + [2 + i // 10 for i in range(200)]
    sales = [(f"5{i:05}", f"{10000 + i % 40}", "cup", 1 + i % 7, START + timedelta(hours=i), 2.5, c, "France") for i, c in enumerate(owners)]
    cancels = [("C" + s[0], *s[1:3], -s[3], s[4] + timedelta(minutes=5), *s[5:]) for s in sales[::10]]
    raw = spark.createDataFrame(sales + sales[:5] + cancels, SCHEMAS["retail_lines"])
    codes = spark.createDataFrame([], SCHEMAS["service_codes"])
    events = cleaning.matched_events(raw, codes).withColumn("part", F.spark_partition_id()).collect()

    assert sorted(e["invoice"] for e in events if e["kind"] == 0 and not e["matched"]) == [s[0] for i, s in enumerate(sales) if i % 10]
    parts = defaultdict(set)
    for e in events:
        parts[e["customer_id"]].add(e["part"])
    assert len(parts[1]) > 10
    assert all(len(held) == 1 for customer, held in parts.items() if customer != 1)
