"""Star schema over the clean lines: calendar, customer and product dimensions, sales fact.

Modal values (a customer's country, a product's standard description) are
computed from pre-aggregated (key, value) counts, so a customer holding a
large share of all lines adds only one row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, day_of_week_sunday0, year_month_key
from tillroll.functions.money import money_sum


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last clean sale day, gaps included."""
    span = clean.agg(F.min("invoice_day").alias("lo"), F.max("invoice_day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week_sunday0(d).alias("day_of_week_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        year_month_key(d).alias("year_month_key"),
    )


def modal_value(counts: DataFrame, key: str, value: str, n: str, ascending_ties: bool = True) -> DataFrame:
    """Per ``key`` the ``value`` with the largest count ``n``; ties to the smallest
    (``ascending_ties``) or largest value in binary order."""
    tie = F.col(value).asc() if ascending_ties else F.col(value).desc()
    w = Window.partitionBy(key).orderBy(F.col(n).desc(), tie)
    return counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def customer_countries(counts: DataFrame) -> DataFrame:
    """The country with most lines of each customer, from the line counts ``n`` per customer and country."""
    return modal_value(counts, "customer_id", "country", "n").select("customer_id", "country")


def dim_customer(clean: DataFrame) -> DataFrame:
    """Customer dimension: modal country, first/last purchase day, invoices, revenue."""
    country = customer_countries(clean.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n")))
    figures = clean.groupBy("customer_id").agg(
        F.min("invoice_day").alias("first_purchase_date"),
        F.max("invoice_day").alias("last_purchase_date"),
        F.count_distinct("invoice").alias("total_invoices"),
        F.round(money_sum("total_price"), 2).alias("total_revenue"),
    )
    return figures.join(country, "customer_id").select(
        "customer_id", "country", "first_purchase_date", "last_purchase_date",
        "total_invoices", "total_revenue",
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Product dimension; codes whose descriptions are all null are absent."""
    desc = modal_value(
        clean.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("n")),
        "stock_code",
        "description",
        "n",
        ascending_ties=False,
    ).select("stock_code", F.col("description").alias("standard_description"))
    figures = clean.groupBy("stock_code").agg(
        # mean of prices held as decimals, so the rounding to cents is exact
        F.round(F.avg(F.col("price").cast("decimal(18,6)")), 2).cast("double").alias("avg_unit_price"),
        F.min("price").alias("min_unit_price"),
        F.max("price").alias("max_unit_price"),
        F.count_distinct("invoice").alias("times_ordered"),
        F.sum("quantity").alias("total_quantity_sold"),
    )
    return desc.join(figures, "stock_code").select(
        "stock_code", "standard_description", "avg_unit_price", "min_unit_price",
        "max_unit_price", "times_ordered", "total_quantity_sold",
    )


def fact_sales(clean: DataFrame) -> DataFrame:
    """One row per clean line with a yyyyMMdd date key."""
    return clean.select(
        "invoice",
        "stock_code",
        "customer_id",
        date_key("invoice_day").alias("date_key"),
        "invoice_date",
        "quantity",
        F.col("price").alias("unit_price"),
        F.col("total_price").alias("revenue"),
    )


def key_violations(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: rows with a null key and key values occurring more than once."""
    parts = []
    for name, (df, key) in dims.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
            ).select(F.lit(name).alias("table_name"), F.col("null_keys").cast("bigint"), "duplicate_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_counts(fact: DataFrame, dim_date_: DataFrame, dim_customer_: DataFrame, dim_product_: DataFrame) -> DataFrame:
    """Fact rows without a match in each dimension (anti joins)."""
    checks = [
        ("dim_date", "date_key", dim_date_),
        ("dim_customer", "customer_id", dim_customer_),
        ("dim_product", "stock_code", dim_product_),
    ]
    parts = [
        fact.join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
        .select(F.lit(name).alias("dimension"), "orphans")
        for name, key, dim in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reconciliation(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and revenue of the clean table and the fact table, and whether they agree."""
    c = clean.agg(F.count(F.lit(1)).alias("clean_rows"), money_sum("total_price").alias("clean_revenue"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"), money_sum("revenue").alias("fact_revenue"))
    return c.crossJoin(f).select(
        "clean_rows",
        "clean_revenue",
        "fact_rows",
        "fact_revenue",
        (
            (F.col("clean_rows") == F.col("fact_rows"))
            & (F.round("clean_revenue", 2) == F.round("fact_revenue", 2))
        ).alias("consistent"),
    )


class StaleTableError(RuntimeError):
    """Raised when the fact table no longer matches the clean table."""


def assert_reconciled(recon: DataFrame) -> None:
    row = recon.first()
    if not row["consistent"]:
        raise StaleTableError(f"fact table does not match the clean table: {row.asDict()}")
