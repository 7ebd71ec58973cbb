"""Hand-made export lines: quoting, empty fields, impossible times."""

from __future__ import annotations

import datetime
import tempfile

from tillroll.operators import legacy
from tillroll.sources.tables import read_retail_csv


def test_made_up_lines(spark):
    tail = "2,2022-12-01 08:26:00,2.5,17850.0,France"
    lines = [
        f",85123A,CUP,{tail}",
        f'1,85123A,"{"x," * 50000}",{tail}',
        f'2,85123A,"WHITE ""HEART"", HOLDER",{tail}',
        "3,85123A,CUP,2,2022-12-01 08:26:60,2.5,17850.0,France",
        f"4,85123A,{tail}",
        "5,85123A,,2,not a date,2.5,,",
    ]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    found = legacy.classify(df)
    good = {r.line_no: r for r in legacy.parsed_lines(found).collect()}
    assert sorted(good) == [0, 1, 2] and good[0].invoice == "" and len(good[1].description) == 100000
    assert good[2].description == 'WHITE "HEART", HOLDER' and good[2].invoice_date == datetime.datetime(2022, 12, 1, 8, 26)
    assert {r.line_no: r.reason for r in legacy.rejects(found).collect()} == {3: "invoice_date", 4: "field_count", 5: "invoice_date"}


def test_doubled_quotes_in_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write(f'{legacy.HEADER}\n1,85123A,"WHITE ""HEART"", HOLDER",2,2022-12-01 08:26:00,2.5,17850.0,France\n')
    row = read_retail_csv(spark, folder).first()
    assert (row.description, row.quantity, row.customer_id) == ('WHITE "HEART", HOLDER', 2, 17850)
