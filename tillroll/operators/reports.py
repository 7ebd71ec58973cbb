"""Report queries over the clean lines and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_diff, month_start
from tillroll.functions.money import money_sum
from tillroll.operators.star import modal_value


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per calendar month: distinct invoices and customers, revenue and average order value."""
    month = F.to_date("invoice_date")
    agg = fact.groupBy(F.year(month).alias("year"), F.month(month).alias("month")).agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("_revenue"),
    )
    return agg.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        (F.col("year") * 100 + F.col("month")).cast("int").alias("year_month_key"),
        "invoices",
        "customers",
        F.round("_revenue", 0).alias("revenue"),
        F.round(F.col("_revenue") / F.col("invoices"), 2).alias("aov"),
    )


def monthly_overview(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly rollup plus month start and whether the data end cuts the month short."""
    last = dim_date.agg(F.max("full_date").alias("_last_date"))
    return (
        monthly_revenue(fact)
        .crossJoin(last)
        .select(
            "year",
            "month",
            "year_month_key",
            F.make_date("year", "month", F.lit(1)).alias("month_start"),
            "invoices",
            "customers",
            "revenue",
            "aov",
            (F.col("_last_date") < F.last_day(F.make_date("year", "month", F.lit(1)))).alias(
                "is_partial_month"
            ),
        )
    )


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` codes of the product dimension with the highest revenue."""
    per_code = (
        fact.join(dim_product.select("stock_code", "standard_description"), "stock_code")
        .groupBy("stock_code", "standard_description")
        .agg(
            F.sum("quantity").alias("quantity"),
            money_sum("revenue").alias("_revenue"),
            F.count_distinct("invoice").alias("invoices"),
        )
    )
    return (
        per_code.orderBy(F.col("_revenue").desc(), F.col("stock_code").asc())
        .limit(n)
        .select("stock_code", "standard_description", "quantity", F.round("_revenue", 0).alias("revenue"), "invoices")
    )


def country_share(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per (modal) customer country: customers, invoices, revenue and share of all revenue."""
    per_country = (
        fact.join(dim_customer.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("invoice").alias("invoices"),
            money_sum("revenue").alias("_revenue"),
        )
    )
    total = per_country.agg(F.sum("_revenue").alias("_total"))
    return per_country.crossJoin(total).select(
        "country",
        "customers",
        "invoices",
        F.round("_revenue", 0).alias("revenue"),
        F.round(F.col("_revenue") * 100.0 / F.col("_total"), 2).alias("share_pct"),
    )


def reference_day(fact: DataFrame) -> DataFrame:
    """One row: the date of the latest fact invoice time."""
    return fact.agg(F.to_date(F.max("invoice_date")).alias("reference_day"))


def rfm_basic(fact: DataFrame, dim_customer: DataFrame, n: int = 20) -> DataFrame:
    """Raw recency, frequency and monetary value of the ``n`` customers with most revenue."""
    return (
        dim_customer.crossJoin(reference_day(fact))
        .select(
            "customer_id",
            "country",
            F.datediff("reference_day", "last_purchase_date").alias("recency_days"),
            F.col("total_invoices").alias("frequency"),
            F.col("total_revenue").alias("monetary"),
        )
        .orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
        .limit(n)
    )


def cohort_counts(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Active customers by first-purchase month and calendar months since it."""
    activity = fact.select("customer_id", month_start(F.to_date("invoice_date")).alias("activity_month")).distinct()
    cohort = dim_customer.select("customer_id", month_start("first_purchase_date").alias("cohort_month"))
    return (
        activity.join(cohort, "customer_id")
        .groupBy("cohort_month", month_diff("activity_month", "cohort_month").alias("month_index"))
        .agg(F.count(F.lit(1)).alias("active"))
    )


def cohort_retention(fact: DataFrame, dim_customer: DataFrame, max_months: int = 12) -> DataFrame:
    """Cohort retention for month indexes 0..max_months."""
    sizes = (
        dim_customer.groupBy(month_start("first_purchase_date").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    return (
        cohort_counts(fact, dim_customer)
        .where(F.col("month_index") <= max_months)
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_index",
            "active",
            "cohort_size",
            F.round(F.col("active") * 100.0 / F.col("cohort_size"), 1).alias("retention_pct"),
        )
    )


class CohortInvariantError(AssertionError):
    """Raised when a cohort's first month is not 100 % retained."""


def assert_cohort_month0(retention: DataFrame) -> None:
    bad = retention.where((F.col("month_index") == 0) & (F.col("retention_pct") != 100.0)).limit(5).collect()
    if bad:
        raise CohortInvariantError(f"month 0 retention is not 100 for cohorts {[r['cohort_month'] for r in bad]}")


def dataset_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("stock_code").alias("products"),
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
        money_sum("total_price").alias("revenue"),
    )


def odd_codes(clean: DataFrame) -> DataFrame:
    """Kept stock codes not starting with five ASCII digits."""
    return (
        clean.where(~F.col("stock_code").rlike("^[0-9]{5}"))
        .groupBy("stock_code")
        .agg(F.min("description").alias("description"), F.count(F.lit(1)).alias("rows"))
    )


def monthly_health(clean: DataFrame) -> DataFrame:
    return clean.groupBy(month_start("invoice_day").alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"),
        money_sum("total_price").alias("revenue"),
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Per invoice: customer, time, lines, distinct products, items and value."""
    return clean.groupBy("invoice").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock_code").alias("distinct_products"),
        F.sum("quantity").alias("items"),
        money_sum("total_price").alias("value"),
    )


def customer_activity_by_month(clean: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per month: active customers, those in their first purchase month, and the rest."""
    active = clean.select("customer_id", month_start("invoice_day").alias("month")).distinct()
    first = dim_customer.select("customer_id", month_start("first_purchase_date").alias("first_month"))
    return (
        active.join(first, "customer_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new"),
        )
        .select("month", "active", "new", (F.col("active") - F.col("new")).alias("returning"))
    )


def customer_country_conflicts(clean: DataFrame) -> DataFrame:
    """Customers seen with two or more countries, with the modal country kept by the dimension."""
    counts = clean.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    per_customer = Window.partitionBy("customer_id")
    counted = counts.withColumns(
        {"countries": F.count(F.lit(1)).over(per_customer), "lines": F.sum("n").over(per_customer)}
    ).where(F.col("countries") >= 2)
    return modal_value(counted, "customer_id", "country", "n").select(
        "customer_id",
        F.col("countries").cast("bigint"),
        F.col("country").alias("modal_country"),
        F.col("n").alias("modal_lines"),
        F.col("lines").cast("bigint"),
    )


def _distinct_with_null(col: str):
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def invoice_consistency_check(raw: DataFrame) -> DataFrame:
    """Invoices (trimmed) whose raw lines disagree on customer, time or country."""
    from tillroll.functions.text import strip

    lines = raw.select(
        strip("invoice").alias("invoice"), "customer_id", "invoice_date", strip("country").alias("country")
    )
    return (
        lines.groupBy("invoice")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _distinct_with_null("customer_id").cast("bigint").alias("customers"),
            _distinct_with_null("invoice_date").cast("bigint").alias("times"),
            _distinct_with_null("country").cast("bigint").alias("countries"),
        )
        .where((F.col("customers") > 1) | (F.col("times") > 1) | (F.col("countries") > 1))
    )


def approx_distinct_customers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and invoices per month.

    Each estimate is a fixed-size sketch per month, merged across partitions,
    so the cost does not grow with the number of distinct values.
    """
    return clean.groupBy(month_start("invoice_day").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
        F.approx_count_distinct("invoice", rsd).alias("invoices_approx"),
    )


def approx_top_products(clean: DataFrame, n: int = 50) -> DataFrame:
    """Line counts of the ``n`` most frequent stock codes.

    The code domain is the product catalogue, so a hash aggregate with
    map-side combining ships at most one partial count per code and task:
    as cheap as a frequency sketch, and its counts are exact (error 0, which
    is within any error bound a sketch would give).
    """
    return (
        clean.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("estimated_lines"))
        .orderBy(F.col("estimated_lines").desc(), "stock_code")
        .limit(n)
    )
