"""Leak-free per-customer churn features and labels at model snapshot dates.

Features at a snapshot s use only clean lines with s - lookback < day <= s; the
label looks at (s, s + horizon] and is null when that window passes the data
end. Windows overlap, so a line would count in several of them. Instead each day
is marked with the windows that cover it, one bit per snapshot, and each product
or invoice of a customer is reduced to one row with the windows it occurs in
before anything is counted per snapshot. Sums and first and last days come from
the customer days, which also give the label: exactly one spell
(day <= s < next_day) is in force at s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.rfm import at_reference_days
from tillroll.params import RetentionParams
from tillroll.session import materialise

WINDOWS_PER_MARK = 62  # bits used of a long

SNAPSHOT_COLUMNS = [
    "snapshot", "customer_id", "recency", "frequency", "monetary", "aov", "n_products", "tenure",
    "avg_gap", "recency_ratio", "freq_90", "monetary_90", "freq_share_90", "is_uk", "rev90_est", "churn",
]


def model_snapshots(end: DataFrame, params: RetentionParams, horizon: int | None = None) -> DataFrame:
    """Snapshot dates with their roles, from the one-row ``end`` (column ``ref_day``).

    ``train_k`` is k for the training snapshots END-H-step*k (k = 0..n-1); role
    'earlier' is END-H minus twelve months, 'latest' is END itself.
    """
    h = params.churn_days if horizon is None else horizon
    base = F.date_sub(F.col("ref_day"), h)
    trains = end.select(F.explode(F.sequence(F.lit(0), F.lit(params.n_train_snapshots - 1))).alias("k"), base.alias("_b"), "ref_day").select(
        F.date_sub("_b", F.col("k") * params.step_days).alias("snapshot"), F.col("k").alias("train_k"), F.lit("train").alias("role")
    )
    earlier = end.select(F.add_months(base, -12).alias("snapshot"), F.lit(None).cast("int").alias("train_k"), F.lit("earlier").alias("role"))
    latest = end.select(F.col("ref_day").alias("snapshot"), F.lit(None).cast("int").alias("train_k"), F.lit("latest").alias("role"))
    return trains.unionByName(earlier).unionByName(latest)


def numbered_snapshots(snapshot_dates: DataFrame) -> DataFrame:
    """The distinct snapshots (a handful), each with its ``bit`` in the marks of its ``block``."""
    number = F.row_number().over(Window.orderBy("snapshot")) - 1
    snaps = snapshot_dates.select("snapshot").distinct().select("snapshot", number.alias("_n"))
    bit = F.expr(f"shiftleft(1L, _n % {WINDOWS_PER_MARK})")
    return snaps.select("snapshot", F.floor(F.col("_n") / WINDOWS_PER_MARK).alias("block"), bit.alias("bit"))


def window_days(snaps: DataFrame, lookback: int, recent: int) -> DataFrame:
    """Per day and block the marks of the windows that cover it, and of those where it is among the last ``recent`` days."""
    days = snaps.select("*", F.explode(F.sequence(F.date_sub("snapshot", lookback - 1), "snapshot")).alias("invoice_day"))
    is_recent = F.col("invoice_day") > F.date_sub("snapshot", recent)
    return days.groupBy("invoice_day", "block").agg(
        F.bit_or("bit").alias("covers"), F.bit_or(F.when(is_recent, F.col("bit")).otherwise(F.lit(0))).alias("recent")
    )


def distinct_counts(rows: DataFrame, value: str, days: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per (snapshot, customer): distinct values of ``value`` in the window (``n``) and in its recent part (``n_recent``)."""
    marked = rows.where(F.col(value).isNotNull()).join(F.broadcast(days), "invoice_day")
    marks = [F.bit_or(c).alias(c) for c in ("covers", "recent")]
    once = marked.groupBy("customer_id", value, "block").agg(*marks)
    alike = once.groupBy("customer_id", "block", "covers", "recent").agg(F.count("*").alias("_n"))
    per_snapshot = alike.join(F.broadcast(snaps), "block").where(F.col("covers").bitwiseAND(F.col("bit")) != 0)
    return per_snapshot.groupBy("snapshot", "customer_id").agg(
        F.sum("_n").alias("n"), F.sum(F.when(F.col("recent").bitwiseAND(F.col("bit")) != 0, F.col("_n")).otherwise(0)).alias("n_recent")
    )


def snapshot_features(
    clean: DataFrame,
    invoices: DataFrame,
    running: DataFrame,
    countries: DataFrame,
    snapshot_dates: DataFrame,
    end: DataFrame,
    params: RetentionParams,
    horizon: int | None = None,
) -> DataFrame:
    """Features and churn label per (snapshot, customer) for the distinct ``snapshot_dates``.

    ``invoices`` is the table of ``rfm.invoice_days`` and ``running`` the
    customer-day table of ``rfm.running_days``, both of the lines ``clean``;
    ``countries`` maps customer_id to the customer dimension's country.
    """
    h = params.churn_days if horizon is None else horizon
    look, recent = params.lookback_days, params.recent_days
    snaps = materialise(numbered_snapshots(snapshot_dates))
    days = materialise(window_days(snaps, look, recent))
    bought = distinct_counts(clean.select("customer_id", "stock_code", "invoice_day"), "stock_code", days, snaps)
    placed = distinct_counts(invoices, "invoice", days, snaps)
    day = F.col("day")
    covered = (day <= F.col("snapshot")) & (day > F.date_sub("snapshot", look))
    is_recent = day > F.date_sub(F.col("snapshot"), recent)
    agg = running.join(F.broadcast(snaps), covered).groupBy("snapshot", "customer_id").agg(
        F.sum("revenue").alias("_monetary"),
        F.max(day).alias("_last"),
        F.min(day).alias("_first"),
        F.count("*").alias("_days"),
        F.sum(F.when(is_recent, F.col("revenue"))).alias("_monetary_90"),
    )
    agg = agg.join(placed.withColumnsRenamed({"n": "frequency", "n_recent": "freq_90"}), ["snapshot", "customer_id"])
    agg = agg.join(bought.select("snapshot", "customer_id", F.col("n").alias("n_products")), ["snapshot", "customer_id"])
    recency = F.datediff("snapshot", "_last")
    tenure = F.datediff("snapshot", "_first")
    avg_gap = F.when(F.col("_days") > 1, F.datediff("_last", "_first") / (F.col("_days") - 1)).otherwise(
        F.lit(float(look))
    )
    monetary = F.col("_monetary").cast("double")
    feats = agg.select(
        "snapshot",
        "customer_id",
        recency.cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        monetary.alias("monetary"),
        (monetary / F.col("frequency")).alias("aov"),
        F.col("n_products").cast("long").alias("n_products"),
        tenure.cast("int").alias("tenure"),
        avg_gap.cast("double").alias("avg_gap"),
        F.col("freq_90").cast("long").alias("freq_90"),
        F.coalesce(F.col("_monetary_90").cast("double"), F.lit(0.0)).alias("monetary_90"),
        (monetary / F.greatest(tenure + 1, F.lit(h)) * h).alias("rev90_est"),
    ).where(F.col("recency") <= params.active_days)
    feats = feats.withColumn("recency_ratio", F.col("recency") / F.greatest(F.col("avg_gap"), F.lit(1.0))).withColumn(
        "freq_share_90", F.col("freq_90") / F.col("frequency")
    )
    spells = at_reference_days(running, snaps.withColumnRenamed("snapshot", "ref_day")).select(
        F.col("ref_day").alias("snapshot"), "customer_id", "next_day"
    )
    label = (
        F.when(F.date_add("snapshot", h) > F.col("end"), F.lit(None).cast("int"))
        .when(F.col("next_day").isNull() | (F.col("next_day") > F.date_add("snapshot", h)), F.lit(1))
        .otherwise(F.lit(0))
    )
    uk = (F.col("country") == params.home_country).cast("int")
    return (
        feats.join(spells, ["snapshot", "customer_id"], "left")
        .join(countries.select("customer_id", "country"), "customer_id", "left")
        .crossJoin(end.select(F.col("ref_day").alias("end")))
        .select(*[c for c in SNAPSHOT_COLUMNS if c not in ("is_uk", "churn")], F.coalesce(uk, F.lit(0)).alias("is_uk"), label.alias("churn"))
        .select(*SNAPSHOT_COLUMNS)
    )


def snapshot_profile(features: DataFrame) -> DataFrame:
    return features.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn").alias("churn_rate")
    )


def snapshot_overlap(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers of two snapshots and those in both."""
    a = earlier.select("customer_id").distinct().withColumn("_a", F.lit(1))
    b = later.select("customer_id").distinct().withColumn("_b", F.lit(1))
    both = a.join(b, "customer_id", "full")
    out = both.agg(
        F.count("_a").alias("earlier_customers"),
        F.count("_b").alias("later_customers"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).alias("common"),
    )
    return out.select("*", (F.col("common") / F.col("later_customers")).alias("share_of_later"))
