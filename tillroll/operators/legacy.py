"""The legacy CSV text export: parse with a fixed schema, quarantine bad lines.

Each text line is split into fields by one regular expression that honours
double-quote quoting (doubled quotes inside), entirely in Spark SQL, so the
parse runs in whole-stage code generation over any number of files. Every
check is explicit, and the first failing one names the reason a line is set
aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header line of every export file, as written by the exporting system.
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
BOM = "﻿"
# One field, of a line with a comma put before it; possessive, so long quoted fields need no stack.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"
REASONS = ("field_count", "quantity", "invoice_date", "price", "customer_id")


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the split line, outer quotes removed and doubled quotes undone."""
    raw = F.try_element_at(F.col("_fields"), F.lit(i + 1))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    body = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(raw)


def _timestamp(text: Column) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).try_cast("decimal(16,6)")
    )


def classify(export: DataFrame) -> DataFrame:
    """Every export line with its split fields, ``kind`` ('skip', 'good', 'bad') and ``reason``."""
    stripped = F.when(F.col("line").startswith(BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    split = export.select(
        "file_name", "line_no", "line",
        (stripped == HEADER).alias("_header"),
        (F.col("line") == "").alias("_empty"),
        F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD), 1).alias("_fields"),
    )
    fields = split.select("*", *[_field(i).alias(f"_f{i}") for i in range(8)])
    qty, date, price, cust = F.col("_f3"), F.col("_f4"), F.col("_f5"), F.col("_f6")
    ts = _timestamp(date)
    checks = [
        F.size("_fields") == 8,
        qty.rlike(INTEGER) & qty.try_cast("bigint").isNotNull(),
        date.rlike(TIMESTAMP) & ts.isNotNull(),
        price.rlike(NUMBER),
        (cust == "") | cust.rlike(NUMBER),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(zip(REASONS, checks))):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    kind = F.when(F.col("_header") | F.col("_empty"), "skip").when(reason.isNull(), "good").otherwise("bad")
    return fields.select("*", ts.alias("_ts"), kind.alias("kind"), reason.alias("reason"))


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Typed raw lines of the good export lines, with their file and line number."""
    good = classified.where(F.col("kind") == "good")

    def empty_null(c: str) -> Column:
        return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))

    return good.select(
        F.col("_f0").alias("invoice"),
        F.col("_f1").alias("stock_code"),
        empty_null("_f2").alias("description"),
        F.col("_f3").try_cast("bigint").alias("quantity"),
        F.col("_ts").alias("invoice_date"),
        F.col("_f5").try_cast("double").alias("price"),
        empty_null("_f6").try_cast("double").cast("bigint").alias("customer_id"),
        F.col("_f7").alias("country"),
        "file_name",
        "line_no",
    )


def rejects(classified: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor parsed, with the first failing check."""
    return classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")
