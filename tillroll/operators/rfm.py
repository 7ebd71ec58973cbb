"""Recency, frequency and monetary value per customer at one or more reference days.

The clean lines are first reduced to one row per customer and purchase day
(revenue of the day and invoices first seen that day), with running totals and
the next purchase day. For any reference day s a customer then has exactly one
row with day <= s < next_day, so the RFM values at many reference days are
read by one range join with a small broadcast table of reference days instead
of re-aggregating the lines once per day. The per-customer window holds one row
per purchase day, so even an account with a third of all lines adds at most
one row per day of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import quintile_score, value_ranks
from tillroll.params import SEGMENTS
from tillroll.session import materialise

MONEY = "decimal(18,2)"
RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r", "f", "m", "fm", "segment"]


def invoice_days(clean: DataFrame) -> DataFrame:
    """Per (customer_id, invoice, invoice_day, country): its lines and their exact revenue.

    What concerns customers and not products is derived from this table, which
    has a fraction of the rows of the clean lines.
    """
    return clean.groupBy("customer_id", "invoice", "invoice_day", "country").agg(
        F.count("*").alias("lines"), F.sum(F.col("total_price").cast(MONEY)).alias("revenue")
    )


def customer_days(invoices: DataFrame) -> DataFrame:
    """Per (customer_id, day): exact revenue of the day and the invoices first seen that day, from ``invoice_days``."""
    first_seen = (
        invoices.groupBy("customer_id", "invoice")
        .agg(F.min("invoice_day").alias("day"))
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("new_invoices"))
    )
    revenue = invoices.groupBy("customer_id", F.col("invoice_day").alias("day")).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    return revenue.join(first_seen, ["customer_id", "day"], "left").select(
        "customer_id", "day", "revenue", F.coalesce("new_invoices", F.lit(0)).alias("new_invoices")
    )


def running_days(days: DataFrame) -> DataFrame:
    """Customer days with running invoice and revenue totals and the next purchase day."""
    w = Window.partitionBy("customer_id").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "customer_id",
        "day",
        "revenue",
        "new_invoices",
        F.lead("day").over(w).alias("next_day"),
        F.sum("new_invoices").over(upto).alias("cum_invoices"),
        F.sum("revenue").over(upto).alias("cum_revenue"),
    )


def at_reference_days(running: DataFrame, refs: DataFrame) -> DataFrame:
    """The running row in force at each reference day of ``refs`` (column ``ref_day``).

    ``refs`` holds a handful of dates fixed by the parameters, so it is broadcast.
    """
    cond = (F.col("day") <= F.col("ref_day")) & (
        F.col("next_day").isNull() | (F.col("next_day") > F.col("ref_day"))
    )
    return running.join(F.broadcast(refs), cond, "inner")


def rfm_values(running: DataFrame, refs: DataFrame) -> DataFrame:
    """Raw recency, frequency and monetary value per (ref_day, customer_id)."""
    return at_reference_days(running, refs).select(
        "ref_day",
        "customer_id",
        F.datediff("ref_day", "day").cast("int").alias("recency"),
        F.col("cum_invoices").cast("long").alias("frequency"),
        F.col("cum_revenue").cast("double").alias("monetary"),
    )


def segment_of(r: Column, fm: Column) -> Column:
    """Rule-based segment from the recency score and the combined frequency-monetary score."""
    return (
        F.when(r >= 4, F.when(fm >= 4, F.lit(SEGMENTS[0])).otherwise(F.lit(SEGMENTS[2])))
        .when(r == 3, F.when(fm >= 3, F.lit(SEGMENTS[1])).otherwise(F.lit(SEGMENTS[3])))
        .otherwise(F.when(fm >= 3, F.lit(SEGMENTS[4])).otherwise(F.lit(SEGMENTS[5])))
    )


def score(values: DataFrame, groups: Sequence[str] = ("ref_day",)) -> DataFrame:
    """Quintile scores r, f, m among the customers of each group, fm and the segment.

    The three values are ranked in one pass over a long (customer, measure,
    value) table; recency enters negated, so ascending ranks score the most
    recent customers highest.
    """
    groups = list(groups)
    measures = F.array(
        F.struct(F.lit("r").alias("_k"), (-F.col("recency").cast("double")).alias("_v")),
        F.struct(F.lit("f").alias("_k"), F.col("frequency").cast("double").alias("_v")),
        F.struct(F.lit("m").alias("_k"), F.col("monetary").cast("double").alias("_v")),
    )
    long = values.select(*groups, "customer_id", F.explode(measures).alias("_p")).select(
        *groups, "customer_id", "_p._k", "_p._v"
    )
    ranks = value_ranks(long, "_v", [*groups, "_k"]).select(
        *groups, "_k", "_v", quintile_score(F.col("avg_rank"), F.col("n")).alias("_s")
    )
    per = long.join(ranks, [*groups, "_k", "_v"]).groupBy(*groups, "customer_id").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_s"))).alias(k) for k in ("r", "f", "m")]
    )
    scored = values.join(per, [*groups, "customer_id"])
    fm = F.floor((F.col("f") + F.col("m")) / 2.0 + 0.5).cast("int")
    return scored.withColumn("fm", fm).withColumn("segment", segment_of(F.col("r"), F.col("fm")))


def rfm_scores(running: DataFrame, refs: DataFrame) -> DataFrame:
    """RFM values, scores and segment per customer at each reference day.

    The per-customer values feed three rankings, so they are checkpointed once
    instead of being recomputed from the lines for every branch.
    """
    return score(materialise(rfm_values(running, refs))).select("ref_day", *RFM_COLUMNS)


def end_day(clean: DataFrame) -> DataFrame:
    """One row, ``ref_day``: the last clean purchase day."""
    return clean.agg(F.max("invoice_day").alias("ref_day"))


def quarter_points(end: DataFrame, quarters: int) -> DataFrame:
    """The ``quarters`` latest calendar quarter ends strictly before the end day, then the end day.

    Columns ``ref_day`` and ``idx`` (0 = oldest).
    """
    qstart = F.to_date(F.date_trunc("quarter", F.col("ref_day")))
    ends = end.select(
        F.explode(F.sequence(F.lit(1), F.lit(quarters))).alias("i"), qstart.alias("_q")
    ).select(
        F.date_sub(F.add_months("_q", -3 * (F.col("i") - 1)), 1).alias("ref_day"),
        (F.lit(quarters) - F.col("i")).alias("idx"),
    )
    return ends.unionByName(end.select("ref_day", F.lit(quarters).alias("idx")))


def segment_pairs(scores: DataFrame, points: DataFrame) -> DataFrame:
    """(customer, from point, to point, from segment, to segment) for consecutive points."""
    indexed = scores.join(F.broadcast(points), "ref_day")
    w = Window.partitionBy("customer_id").orderBy("idx")
    nxt = indexed.select(
        "customer_id",
        "idx",
        F.col("ref_day").alias("from_date"),
        F.col("segment").alias("from_segment"),
        F.lead("idx").over(w).alias("next_idx"),
        F.lead("ref_day").over(w).alias("to_date"),
        F.lead("segment").over(w).alias("to_segment"),
    )
    return nxt.where(F.col("next_idx") == F.col("idx") + 1).drop("next_idx")


def segment_history(scores: DataFrame, points: DataFrame) -> DataFrame:
    """Validity periods: one row per customer and run of consecutive points with the same segment.

    A period lasts from its first point until the first of the next period; the
    last one is open. A customer has one row per point here, whatever the lines.
    """
    timeline = Window.partitionBy("customer_id").orderBy("idx")
    scored = scores.join(F.broadcast(points), "ref_day").withColumn("_before", F.lag("segment").over(timeline))
    starts = scored.where(~F.col("segment").eqNullSafe(F.col("_before")))
    after = points.agg((F.max("idx") + 1).alias("_end"))
    return starts.crossJoin(F.broadcast(after)).select(
        "customer_id", "segment", F.col("ref_day").alias("valid_from"), F.lead("ref_day").over(timeline).alias("valid_to"),
        (F.coalesce(F.lead("idx").over(timeline), "_end") - F.col("idx")).cast("int").alias("points"))


def segment_stability(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Per consecutive pair of points: customers scored at both and the share keeping the segment."""
    steps = points.alias("a").join(points.alias("b"), F.col("b.idx") == F.col("a.idx") + 1).select(
        F.col("a.ref_day").alias("from_date"), F.col("b.ref_day").alias("to_date")
    )
    agg = pairs.groupBy("from_date", "to_date").agg(
        F.count(F.lit(1)).alias("common"),
        F.sum((F.col("from_segment") == F.col("to_segment")).cast("long")).alias("same"),
    )
    return steps.join(agg, ["from_date", "to_date"], "left").select(
        "from_date",
        "to_date",
        F.coalesce("common", F.lit(0)).cast("long").alias("common"),
        F.round(100.0 * F.col("same") / F.col("common"), 1).alias("same_pct"),
    )


def weighted_stability(stability: DataFrame) -> DataFrame:
    """One row: mean of the rounded same_pct weighted by common, and its range."""
    return stability.agg(
        (F.sum(F.col("same_pct") * F.col("common")) / F.sum("common")).alias("weighted_same_pct"),
        F.min("same_pct").alias("min_same_pct"),
        F.max("same_pct").alias("max_same_pct"),
    )


def transition_matrix(pairs: DataFrame) -> DataFrame:
    """Pooled transition shares from each present segment to each of the six segments."""
    counts = pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("pairs"))
    present = counts.groupBy("from_segment").agg(F.sum("pairs").alias("from_total"))
    cells = present.select(
        "from_segment", "from_total", F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("to_segment")
    )
    return cells.join(counts, ["from_segment", "to_segment"], "left").select(
        "from_segment",
        "to_segment",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        (100.0 * F.coalesce("pairs", F.lit(0)) / F.col("from_total")).alias("pct"),
    )


def segment_profile(scores: DataFrame, actions: DataFrame) -> DataFrame:
    """Per segment of ``actions``: size, revenue, mean RFM values and shares, in display order."""
    per = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast(MONEY)).alias("revenue"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )
    totals = scores.agg(
        F.count(F.lit(1)).alias("all_customers"), F.sum(F.col("monetary").cast(MONEY)).alias("all_revenue")
    )
    joined = actions.select("segment", "display_order").join(per, "segment", "left").crossJoin(totals)
    customers = F.coalesce("customers", F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0)).cast("double")
    return joined.select(
        "segment",
        "display_order",
        customers.alias("customers"),
        F.round(revenue, 1).alias("revenue"),
        F.round("mean_recency", 1).alias("mean_recency"),
        F.round("mean_frequency", 1).alias("mean_frequency"),
        F.round("mean_monetary", 1).alias("mean_monetary"),
        F.round(100.0 * customers / F.col("all_customers"), 1).alias("customer_share_pct"),
        F.round(100.0 * revenue / F.col("all_revenue").cast("double"), 1).alias("revenue_share_pct"),
    ).orderBy("display_order")
