"""Star-schema job and the queries over the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, reports, star, star_changes
from tillroll.params import DEFAULT
from tillroll.plans.common import clean_lines, clean_table, sql_round, with_clean
from tillroll.plans.cleaning import clean_retail_lines
from tillroll.plans.feed import MERGE_FEED_INTO_LINES_SQL, merged_lines
from tillroll.session import materialise, new_run_folder
from tillroll.sources import tables
from tillroll.sources.sinks import export_csv, read_table, save_table, table_counts

# mean price in cents, rounded half up, in integer arithmetic on micro-units
R_AVG = (
    "((2 * sum(CAST(round(price * 1000000) AS HUGEINT)) + count(*) * 10000)"
    " // (2 * count(*) * 10000))::DOUBLE / 100"
)

STAR_KEYS = {"dim_date": "date_key", "dim_customer": "customer_id", "dim_product": "stock_code"}
STAR_TABLES = (*STAR_KEYS, "fact_sales")


class DimensionKeyError(AssertionError):
    """Raised when a dimension has a null or repeated key."""


def build_star(clean: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the four star tables below ``out`` (replacing old ones) and check them.

    Fails on null or duplicate dimension keys and when the fact table does not
    reconcile with the clean table; orphan fact rows are reported, not fatal
    (codes whose descriptions are all null have no product row).
    """
    built = {
        "dim_date": save_table(star.dim_date(clean), out, "dim_date"),
        "dim_customer": save_table(star.dim_customer(clean), out, "dim_customer"),
        "dim_product": save_table(star.dim_product(clean), out, "dim_product"),
        "fact_sales": save_table(star.fact_sales(clean), out, "fact_sales"),
    }
    keys = star.key_violations(
        {
            "dim_date": (built["dim_date"], "date_key"),
            "dim_customer": (built["dim_customer"], "customer_id"),
            "dim_product": (built["dim_product"], "stock_code"),
        }
    )
    bad = [r.asDict() for r in keys.collect() if r["null_keys"] or r["duplicate_keys"]]
    if bad:
        raise DimensionKeyError(f"dimension key violations: {bad}")
    save_table(
        star.orphan_counts(built["fact_sales"], built["dim_date"], built["dim_customer"], built["dim_product"]),
        out,
        "orphan_counts",
    )
    star.assert_reconciled(star.reconciliation(clean, built["fact_sales"]))
    return built


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Star-schema job: clean table -> dimensions and fact, with integrity checks.

    Returns one row per built table with its row count.
    """
    out = new_run_folder(spark, "star")
    clean = clean_retail_lines(spark, folder, out)
    build_star(clean, out)
    return table_counts(spark, out, STAR_TABLES)


def refresh_star(spark: SparkSession, clean: DataFrame, out: str) -> DataFrame:
    """Replace the star tables of the run in ``out`` by those of ``clean`` and count the differences per table.

    Fails if the run has no star tables yet, and on the checks of ``build_star``.
    """
    old = {name: read_table(spark, out, name) for name in STAR_TABLES}
    new = build_star(clean, out)
    parts = []
    for name in STAR_TABLES:
        key = STAR_KEYS.get(name)
        changes = star_changes.dimension_changes(old[name], new[name], key) if key else star_changes.row_changes(old[name], new[name])
        counts = [df[name].agg(F.count("*").alias(alias)) for df, alias in ((old, "old_rows"), (new, "new_rows"))]
        parts.append(counts[0].crossJoin(counts[1]).crossJoin(changes).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def refresh_star_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the star tables up to date with the feed files; one row per table tells what was added, changed and removed."""
    out = out or new_run_folder(spark, "star-refresh")
    build_star(materialise(clean_lines(spark, folder)), out)
    matched = cleaning.match_cancellations(merged_lines(spark, folder), tables.service_codes(spark, folder))
    return refresh_star(spark, materialise(cleaning.clean_from_matched(matched)), out)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(clean_lines(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(clean_table(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(clean_table(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_sales(clean_lines(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return star.key_violations(
        {
            "dim_date": (star.dim_date(clean), "date_key"),
            "dim_customer": (star.dim_customer(clean), "customer_id"),
            "dim_product": (star.dim_product(clean), "stock_code"),
        }
    )


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return star.orphan_counts(star.fact_sales(clean), star.dim_date(clean), star.dim_customer(clean), star.dim_product(clean))


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return star.reconciliation(clean, star.fact_sales(clean))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(fact_sales(spark, folder))


def monthly_overview(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly figures, also written as a CSV folder below ``out`` (by default a new run folder)."""
    clean = clean_table(spark, folder)
    overview = materialise(reports.monthly_overview(star.fact_sales(clean), star.dim_date(clean)))
    export_csv(overview, out or new_run_folder(spark, "report"), "monthly_overview", single_file=True)
    return overview


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return reports.top_products(star.fact_sales(clean), star.dim_product(clean))


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return reports.country_share(star.fact_sales(clean), star.dim_customer(clean))


def rfm_basic(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return reports.rfm_basic(star.fact_sales(clean), star.dim_customer(clean))


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return reports.cohort_counts(star.fact_sales(clean), star.dim_customer(clean))


def cohort_retention(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cohort retention, checked to start at 100 % and written as a CSV folder below ``out`` (by default a new run folder)."""
    clean = clean_table(spark, folder)
    retention = materialise(reports.cohort_retention(star.fact_sales(clean), star.dim_customer(clean), DEFAULT.max_cohort_months))
    reports.assert_cohort_month0(retention)
    export_csv(retention, out or new_run_folder(spark, "report"), "cohort_retention", single_file=True)
    return retention


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dataset_summary(clean_lines(spark, folder))


def odd_codes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.odd_codes(clean_lines(spark, folder))


def monthly_health(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_health(clean_lines(spark, folder))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_totals(clean_lines(spark, folder))


def customer_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    return reports.customer_activity_by_month(clean, star.dim_customer(clean))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_country_conflicts(clean_table(spark, folder))


def invoice_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_consistency_check(tables.retail_lines(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(clean_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_top_products(clean_lines(spark, folder))


# ---- DuckDB SQL of the star tables and the star queries ----------------------

STAR_CTES = f"""
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week_num,
         strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend, CAST(strftime(d, '%Y%m') AS INTEGER) AS year_month_key
  FROM (SELECT unnest(generate_series(min(invoice_day), max(invoice_day), INTERVAL 1 DAY))::DATE AS d FROM clean)
),
cust_country AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC) AS rn
    FROM (SELECT customer_id, country, count(*) AS n FROM clean GROUP BY ALL)
  ) WHERE rn = 1
),
dim_customer AS (
  SELECT c.customer_id, k.country, min(invoice_day) AS first_purchase_date, max(invoice_day) AS last_purchase_date,
         count(DISTINCT invoice) AS total_invoices,
         round(sum(CAST(total_price AS DECIMAL(18,2)))::DOUBLE, 2) AS total_revenue
  FROM clean c JOIN cust_country k USING (customer_id)
  GROUP BY c.customer_id, k.country
),
prod_desc AS (
  SELECT stock_code, description AS standard_description FROM (
    SELECT stock_code, description, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description DESC) AS rn
    FROM (SELECT stock_code, description, count(*) AS n FROM clean WHERE description IS NOT NULL GROUP BY ALL)
  ) WHERE rn = 1
),
dim_product AS (
  SELECT c.stock_code, p.standard_description, {R_AVG} AS avg_unit_price,
         min(price) AS min_unit_price, max(price) AS max_unit_price,
         count(DISTINCT invoice) AS times_ordered, sum(quantity)::BIGINT AS total_quantity_sold
  FROM clean c JOIN prod_desc p USING (stock_code)
  GROUP BY c.stock_code, p.standard_description
),
fact_sales AS (
  SELECT invoice, stock_code, customer_id, CAST(strftime(invoice_day, '%Y%m%d') AS INTEGER) AS date_key,
         invoice_date, quantity, price AS unit_price, total_price AS revenue
  FROM clean
)"""


def with_star(body: str, extra: str = "") -> str:
    return with_clean(body, STAR_CTES.strip() + (f",\n{extra}" if extra else ""))


DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")

# The same queries with the feed merged into the lines.
_MERGED = f"WITH merged_lines AS ({MERGE_FEED_INTO_LINES_SQL}), retail_lines AS (SELECT * FROM merged_lines), "
_STATES = ", ".join(
    f"old_{name} AS ({sql}), new_{name} AS ({_MERGED}{sql.removeprefix('WITH ')})"
    for name, sql in zip(STAR_TABLES, (DIM_DATE_SQL, DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL))
)
_CHANGES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM old_{name}) AS old_rows, (SELECT count(*) FROM new_{name}) AS new_rows,
  (SELECT count(*) FROM new_{name} WHERE {key} NOT IN (SELECT {key} FROM old_{name})) AS added,
  (SELECT count(*) FROM (SELECT * FROM new_{name} EXCEPT SELECT * FROM old_{name}) WHERE {key} IN (SELECT {key} FROM old_{name})) AS changed,
  (SELECT count(*) FROM old_{name} WHERE {key} NOT IN (SELECT {key} FROM new_{name})) AS removed"""
    for name, key in STAR_KEYS.items()
)
REFRESH_STAR_SCHEMA_SQL = f"""WITH {_STATES} {_CHANGES}
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM old_fact_sales), (SELECT count(*) FROM new_fact_sales),
  (SELECT count(*) FROM (SELECT * FROM new_fact_sales EXCEPT ALL SELECT * FROM old_fact_sales)), 0,
  (SELECT count(*) FROM (SELECT * FROM old_fact_sales EXCEPT ALL SELECT * FROM new_fact_sales))"""

KEY_VIOLATIONS_SQL = with_star(
    """SELECT 'dim_date' AS table_name, count(*) FILTER (WHERE date_key IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
FROM dim_date
UNION ALL
SELECT 'dim_customer', count(*) FILTER (WHERE customer_id IS NULL),
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM dim_customer
UNION ALL
SELECT 'dim_product', count(*) FILTER (WHERE stock_code IS NULL),
       (SELECT count(*) FROM (SELECT stock_code FROM dim_product WHERE stock_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
FROM dim_product"""
)

ORPHAN_COUNTS_SQL = with_star(
    """SELECT 'dim_date' AS dimension, count(*) AS orphans FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'dim_customer', count(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'dim_product', count(*) FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.stock_code = f.stock_code)"""
)

RECONCILIATION_SQL = with_star(
    """SELECT c.clean_rows, c.clean_revenue, f.fact_rows, f.fact_revenue,
       c.clean_rows = f.fact_rows AND round(c.clean_revenue, 2) = round(f.fact_revenue, 2) AS consistent
FROM (SELECT count(*) AS clean_rows, sum(CAST(total_price AS DECIMAL(18,2)))::DOUBLE AS clean_revenue FROM clean) c,
     (SELECT count(*) AS fact_rows, sum(CAST(revenue AS DECIMAL(18,2)))::DOUBLE AS fact_revenue FROM fact_sales) f"""
)

MONTHLY_REVENUE_BODY = f"""SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(year(invoice_date) * 100 + month(invoice_date) AS INTEGER) AS year_month_key,
       count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
       round(sum(CAST(revenue AS DECIMAL(18,2)))::DOUBLE, 0) AS revenue,
       {sql_round("sum(CAST(revenue AS DECIMAL(18,2)))::DOUBLE / count(DISTINCT invoice)", 2)} AS aov
FROM fact_sales GROUP BY ALL"""

MONTHLY_REVENUE_SQL = with_star(MONTHLY_REVENUE_BODY)

MONTHLY_OVERVIEW_SQL = with_star(
    """SELECT year, month, year_month_key, make_date(year, month, 1) AS month_start, invoices, customers,
       revenue, aov, (SELECT max(full_date) FROM dim_date) < last_day(make_date(year, month, 1)) AS is_partial_month
FROM monthly""",
    f"monthly AS ({MONTHLY_REVENUE_BODY})",
)

TOP_PRODUCTS_SQL = with_star(
    """SELECT stock_code, standard_description, quantity, round(rev, 0) AS revenue, invoices FROM (
  SELECT f.stock_code, p.standard_description, sum(f.quantity)::BIGINT AS quantity,
         sum(CAST(f.revenue AS DECIMAL(18,2)))::DOUBLE AS rev, count(DISTINCT f.invoice) AS invoices
  FROM fact_sales f JOIN dim_product p USING (stock_code) GROUP BY ALL
) ORDER BY rev DESC, stock_code ASC LIMIT 20"""
)

COUNTRY_SHARE_SQL = with_star(
    f"""SELECT country, customers, invoices, round(rev, 0) AS revenue,
       {sql_round("rev * 100.0 / sum(rev) OVER ()", 2)} AS share_pct FROM (
  SELECT d.country, count(DISTINCT f.customer_id) AS customers, count(DISTINCT f.invoice) AS invoices,
         sum(CAST(f.revenue AS DECIMAL(18,2)))::DOUBLE AS rev
  FROM fact_sales f JOIN dim_customer d USING (customer_id) GROUP BY d.country)"""
)

RFM_BASIC_SQL = with_star(
    """SELECT customer_id, country,
       CAST(date_diff('day', last_purchase_date, (SELECT max(invoice_date)::DATE FROM fact_sales)) AS INTEGER) AS recency_days,
       total_invoices AS frequency, total_revenue AS monetary
FROM dim_customer ORDER BY monetary DESC, customer_id ASC LIMIT 20"""
)

COHORT_COUNTS_BODY = """SELECT c.cohort_month, CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS month_index,
       count(*) AS active
FROM (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS m FROM fact_sales) a
JOIN (SELECT customer_id, date_trunc('month', first_purchase_date)::DATE AS cohort_month FROM dim_customer) c USING (customer_id)
GROUP BY ALL"""

COHORT_COUNTS_SQL = with_star(COHORT_COUNTS_BODY)

COHORT_RETENTION_SQL = with_star(
    f"""SELECT k.cohort_month, k.month_index, k.active, s.cohort_size,
       {sql_round("k.active * 100.0 / s.cohort_size", 1)} AS retention_pct
FROM counts k JOIN sizes s USING (cohort_month) WHERE k.month_index <= 12""",
    f"""counts AS ({COHORT_COUNTS_BODY}),
sizes AS (SELECT date_trunc('month', first_purchase_date)::DATE AS cohort_month, count(*) AS cohort_size FROM dim_customer GROUP BY 1)""",
)

DATASET_SUMMARY_SQL = with_clean(
    """SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
       count(DISTINCT stock_code) AS products, min(invoice_date) AS first_time, max(invoice_date) AS last_time,
       sum(CAST(total_price AS DECIMAL(18,2)))::DOUBLE AS revenue FROM clean"""
)

ODD_CODES_SQL = with_clean(
    """SELECT stock_code, min(description) AS description, count(*) AS rows FROM clean
WHERE NOT regexp_matches(stock_code, '^[0-9]{5}') GROUP BY stock_code"""
)

MONTHLY_HEALTH_SQL = with_clean(
    """SELECT date_trunc('month', invoice_day)::DATE AS month, count(DISTINCT customer_id) AS customers,
       sum(CAST(total_price AS DECIMAL(18,2)))::DOUBLE AS revenue FROM clean GROUP BY 1"""
)

INVOICE_TOTALS_SQL = with_clean(
    """SELECT invoice, min(customer_id) AS customer_id, min(invoice_date) AS invoice_date, count(*) AS lines,
       count(DISTINCT stock_code) AS distinct_products, sum(quantity)::BIGINT AS items,
       sum(CAST(total_price AS DECIMAL(18,2)))::DOUBLE AS value FROM clean GROUP BY invoice"""
)

CUSTOMER_ACTIVITY_BY_MONTH_SQL = with_star(
    """SELECT a.month, count(*) AS active, count(*) FILTER (WHERE a.month = f.first_month) AS new,
       count(*) - count(*) FILTER (WHERE a.month = f.first_month) AS returning
FROM (SELECT DISTINCT customer_id, date_trunc('month', invoice_day)::DATE AS month FROM clean) a
JOIN (SELECT customer_id, date_trunc('month', first_purchase_date)::DATE AS first_month FROM dim_customer) f USING (customer_id)
GROUP BY a.month"""
)

CUSTOMER_COUNTRY_CONFLICTS_SQL = with_clean(
    """SELECT customer_id, countries, country AS modal_country, n AS modal_lines, lines FROM (
  SELECT customer_id, country, n, count(*) OVER w AS countries, sum(n) OVER w AS lines,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC) AS rn
  FROM (SELECT customer_id, country, count(*) AS n FROM clean GROUP BY ALL)
  WINDOW w AS (PARTITION BY customer_id)
) WHERE rn = 1 AND countries >= 2"""
)

INVOICE_CONSISTENCY_CHECK_SQL = f"""
WITH t AS (SELECT trim(invoice, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS invoice,
                  customer_id, invoice_date,
                  trim(country, (' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS country
           FROM retail_lines)
SELECT * FROM (
  SELECT invoice, count(*) AS lines,
         count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
         count(DISTINCT invoice_date) + max(CASE WHEN invoice_date IS NULL THEN 1 ELSE 0 END) AS times,
         count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries
  FROM t GROUP BY invoice
) WHERE customers > 1 OR times > 1 OR countries > 1
"""
