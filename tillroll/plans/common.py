"""Shared wiring from an input folder to the clean lines and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.session import new_run_folder
from tillroll.sources import tables
from tillroll.sources.sinks import save_table


def matched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales surviving cleaning steps 1-5 with their cancellation match."""
    return cleaning.match_cancellations(tables.retail_lines(spark, folder), tables.service_codes(spark, folder))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of the raw lines in ``folder`` (lazy)."""
    return cleaning.clean_from_matched(matched_sales(spark, folder))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table, computed once and written to a run folder of its own.

    For queries that read the clean lines in several branches (a dimension
    and the fact, counts and figures): without it each branch would repeat
    the scan, the shuffle and both windows of the cancellation matching. The
    table is stored by column, so a branch reads only the columns it needs.
    """
    return save_table(clean_lines(spark, folder), new_run_folder(spark, "clean"), "clean_retail")


def sql_round(expr: str, digits: int) -> str:
    """DuckDB text rounding a double the way Spark does: half up on its shortest decimal form."""
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {digits})::DOUBLE"



# DuckDB SQL of the clean lines over the input tables, as common table
# expressions ending in ``clean`` (and ``matched_sales``). Independent of the
# Spark formulation: a sale is cancelled when the running sale/cancel balance
# of its key later drops below its own level.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
EVENT_ORDER_SQL = (
    "invoice_date, kind, invoice NULLS FIRST, price NULLS FIRST, "
    "description NULLS FIRST, country NULLS FIRST"
)
CLEAN_LINES_CTES = f"""
norm AS (
  SELECT trim(invoice, {WS}) AS invoice, upper(trim(stock_code, {WS})) AS stock_code,
         description, quantity, invoice_date, price, customer_id, country
  FROM retail_lines
),
flagged AS (
  SELECT n.*,
    (n.stock_code IN (SELECT code FROM service_codes WHERE match_kind = 'exact')
     OR EXISTS (SELECT 1 FROM service_codes s
                WHERE s.match_kind = 'pattern' AND regexp_full_match(n.stock_code, s.code))) AS is_service
  FROM norm n
),
sales AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM flagged
  WHERE customer_id IS NOT NULL AND quantity > 0 AND NOT starts_with(invoice, 'C')
    AND price > 0 AND NOT coalesce(is_service, true)
),
cancels AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM norm WHERE customer_id IS NOT NULL AND starts_with(invoice, 'C')
),
events AS (
  SELECT *, 0 AS kind, quantity AS match_qty FROM sales
  UNION ALL
  SELECT *, 1 AS kind, -quantity AS match_qty FROM cancels
),
walk AS (
  SELECT *,
    sum(CASE WHEN kind = 0 THEN 1 ELSE -1 END) OVER (
      PARTITION BY customer_id, stock_code, match_qty ORDER BY {EVENT_ORDER_SQL}
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
    row_number() OVER (
      PARTITION BY customer_id, stock_code, match_qty ORDER BY {EVENT_ORDER_SQL}) AS pos
  FROM events
),
later AS (
  SELECT *,
    min(s) OVER (PARTITION BY customer_id, stock_code, match_qty ORDER BY {EVENT_ORDER_SQL}
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
  FROM walk
),
matched_sales AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         coalesce(later_min < s, false) AS cancelled, s, pos, match_qty
  FROM later WHERE kind = 0
),
clean AS (
  SELECT invoice, stock_code, trim(description, {WS}) AS description, quantity, invoice_date,
         CAST(invoice_date AS DATE) AS invoice_day, price,
         {sql_round('quantity * price', 2)} AS total_price, customer_id, trim(country, {WS}) AS country
  FROM matched_sales WHERE NOT cancelled
)
"""


def with_clean(sql_body: str, extra_ctes: str = "") -> str:
    """Prefix ``sql_body`` with the clean-line CTEs (and optional further CTEs)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_LINES_CTES}{more}\n{sql_body}"
