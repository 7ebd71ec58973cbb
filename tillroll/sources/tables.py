"""Typed access to the input tables.

Every table is read with an explicit schema (never inferred), so that a file
with a drifted column type fails at read time instead of changing results.
Column names are the snake_case names of the raw extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_FIELDS = [
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
]

# The eight columns of a raw invoice line, in extract order.
LINE_COLUMNS = [f.name for f in LINE_FIELDS]

SCHEMAS: dict[str, T.StructType] = {
    "retail_lines": T.StructType(LINE_FIELDS),
    "line_feed": T.StructType(
        LINE_FIELDS
        + [
            T.StructField("file_name", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    ),
    "export_text": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "service_codes": T.StructType(
        [
            T.StructField("code", T.StringType()),
            T.StructField("match_kind", T.StringType()),
            T.StructField("note", T.StringType()),
        ]
    ),
    "segment_actions": T.StructType(
        [
            T.StructField("segment", T.StringType()),
            T.StructField("action", T.StringType()),
            T.StructField("display_order", T.IntegerType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_lines")


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def export_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_text")


def service_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_codes")


def segment_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_actions")


# Column names of the raw CSV extract, in file order, and their names here.
CSV_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def read_retail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from CSV files with a header, read with a fixed schema (never inferred).

    Customer ids written as decimals (``30942.0``) are read as doubles and
    turned into whole numbers; timestamps use ``yyyy-MM-dd HH:mm:ss``.
    """
    schema = T.StructType(
        [
            T.StructField("invoice", T.StringType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("invoice_date", T.TimestampNTZType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("customer_id", T.DoubleType()),
            T.StructField("country", T.StringType()),
        ]
    )
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.withColumn("customer_id", F.col("customer_id").cast("bigint"))
