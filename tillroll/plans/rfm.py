"""RFM job: scores and segments at the data end, their quarterly stability, k-means clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clusters, rfm, star, suggestions
from tillroll.params import DEFAULT, SEGMENTS, RetentionParams
from tillroll.plans.common import clean_lines, clean_table, with_clean
from tillroll.session import materialise, new_run_folder
from tillroll.sources import tables
from tillroll.sources.sinks import read_table, save_table


def _running(clean: DataFrame) -> DataFrame:
    return rfm.running_days(rfm.customer_days(materialise(rfm.invoice_days(clean))))


def scores_at_end(clean: DataFrame) -> DataFrame:
    """RFM scores of every customer at the last clean purchase day (with ``ref_day``)."""
    return rfm.rfm_scores(_running(clean), rfm.end_day(clean))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores_at_end(clean_table(spark, folder)).drop("ref_day")


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    scores = scores_at_end(clean_table(spark, folder))
    return rfm.segment_profile(scores, tables.segment_actions(spark, folder))


def _quarter_scores(clean: DataFrame, params: RetentionParams):
    points = rfm.quarter_points(rfm.end_day(clean), params.rfm_quarters)
    return rfm.rfm_scores(_running(clean), points.select("ref_day")), points


def _quarter_pairs(clean: DataFrame, params: RetentionParams):
    scores, points = _quarter_scores(clean, params)
    return rfm.segment_pairs(scores, points), points


def segment_history(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """From when until when each customer was in which segment, for reports as of a past date."""
    return rfm.segment_history(*_quarter_scores(clean_table(spark, folder), params))


def product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each potential loyalist that go with what the customer has bought."""
    clean = clean_table(spark, folder)
    customers = scores_at_end(clean).where(F.col("segment") == SEGMENTS[2]).select("customer_id")
    names = star.dim_product(clean).select("stock_code", "standard_description")
    return suggestions.suggest(clean, customers).join(names, "stock_code", "left").select(
        "customer_id", "rank", "stock_code", "standard_description", "score")


def segment_stability(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT, out: str | None = None) -> DataFrame:
    """Share of customers in the same segment from quarter to quarter; their weighted mean is written as ``segment_stability_summary``."""
    pairs, points = _quarter_pairs(clean_table(spark, folder), params)
    stability = materialise(rfm.segment_stability(pairs, points))
    save_table(rfm.weighted_stability(stability), out or new_run_folder(spark, "stability"), "segment_stability_summary")
    return stability


def transition_matrix(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    pairs, _ = _quarter_pairs(clean_table(spark, folder), params)
    return rfm.transition_matrix(pairs)


def segment_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and customers split by each customer's segment at the data end.

    Lines are first reduced to (month, customer) revenue, so the join with the
    per-customer segment moves one row per customer and month, not every line.
    """
    clean = clean_table(spark, folder)
    per = clean.groupBy(F.trunc("invoice_day", "MM").alias("month"), "customer_id").agg(
        F.sum(F.col("total_price").cast("decimal(18,2)")).alias("_rev")
    )
    seg = scores_at_end(clean).select("customer_id", "segment")
    return per.join(seg, "customer_id").groupBy("month", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").cast("double").alias("revenue")
    )


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.standardised_points(rfm_scores(spark, folder))


def kmeans_selection(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    points = _points(spark, folder).persist()
    try:
        out = clusters.kmeans_selection(points, params.kmeans_ks, params.kmeans_restarts, params.seed)
    finally:
        points.unpersist()
    return out


def labelled_customers(points: DataFrame, params: RetentionParams) -> DataFrame:
    """Customers with their final cluster label (best of ``kmeans_restarts`` fits)."""
    fit = clusters.best_kmeans(points, params.kmeans_k, params.kmeans_restarts, params.seed)
    return clusters.relabel_by_monetary(clusters.assign(fit, points)).drop("features", *clusters.POINT_COLS)


def _labelled(spark: SparkSession, folder: str, params: RetentionParams) -> DataFrame:
    points = materialise(_points(spark, folder))
    return labelled_customers(points, params)


def kmeans_profile(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return clusters.cluster_profile(_labelled(spark, folder, params))


def segment_cluster_crosstab(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return clusters.crosstab(_labelled(spark, folder, params))


def segment_cluster_agreement(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return clusters.adjusted_rand(clusters.crosstab(_labelled(spark, folder, params)))


def segment_table(labelled: DataFrame, clean: DataFrame) -> DataFrame:
    """The persisted segment table: RFM columns, cluster, country and reference day."""
    country = star.dim_customer(clean).select("customer_id", "country")
    return labelled.join(country, "customer_id", "left").select(
        *rfm.RFM_COLUMNS, F.col("cluster").cast("int").alias("cluster"), "country",
        F.col("ref_day").alias("reference_date"),
    )


def build_segments(clean: DataFrame, actions: DataFrame, out: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """Write the segment table and every RFM and clustering report below ``out``."""
    running = save_table(_running(clean), out, "customer_running_days")
    end = rfm.end_day(clean)
    scores = save_table(rfm.rfm_scores(running, end), out, "rfm_scores")
    save_table(rfm.segment_profile(scores, actions), out, "segment_profile")
    points = rfm.quarter_points(end, params.rfm_quarters)
    pairs = save_table(rfm.segment_pairs(rfm.rfm_scores(running, points.select("ref_day")), points), out, "segment_pairs")
    stability = save_table(rfm.segment_stability(pairs, points), out, "segment_stability")
    save_table(rfm.weighted_stability(stability), out, "segment_stability_summary")
    save_table(rfm.transition_matrix(pairs), out, "transition_matrix")
    pts = save_table(clusters.standardised_points(scores), out, "rfm_points")
    save_table(clusters.kmeans_selection(pts, params.kmeans_ks, params.kmeans_restarts, params.seed), out, "kmeans_selection")
    labelled = save_table(labelled_customers(pts, params), out, "rfm_clusters")
    save_table(clusters.cluster_profile(labelled), out, "kmeans_profile")
    table = clusters.crosstab(labelled)
    save_table(table, out, "segment_cluster_crosstab")
    save_table(clusters.adjusted_rand(table), out, "segment_cluster_agreement")
    return save_table(segment_table(labelled, clean), out, "customer_segments")


def rfm_segmentation(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """RFM job: score, segment and cluster every customer at the data end; returns the segment table."""
    out = new_run_folder(spark, "rfm")
    clean = save_table(clean_lines(spark, folder), out, "clean_retail")
    return build_segments(clean, tables.segment_actions(spark, folder), out, params)


class StaleSegmentsError(RuntimeError):
    """Raised when a written segment table does not belong to the current clean table."""


def load_segments(spark: SparkSession, out: str, clean: DataFrame) -> DataFrame:
    """The segment table of the run in ``out``; fails if it is missing or has another data end or size than ``clean``."""
    segments = read_table(spark, out, "customer_segments")
    got = segments.agg(F.max("reference_date").alias("end"), F.count("*").alias("n")).first()
    due = clean.agg(F.max("invoice_day").alias("end"), F.countDistinct("customer_id").alias("n")).first()
    if got != due:
        raise StaleSegmentsError(f"segment table in {out} has end {got['end']} and {got['n']} rows; expected {due['end']} and {due['n']}")
    return segments


# ---- DuckDB SQL --------------------------------------------------------------
# Scores from plain aggregates and average ranks (min rank plus half the ties).

def _scored_ctes(ref_expr: str, name: str = "scored", source: str = "clean") -> str:
    return f"""{name}_v AS (
  SELECT customer_id, CAST(({ref_expr}) - max(invoice_day) AS INTEGER) AS recency,
         count(DISTINCT invoice) AS frequency,
         CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS monetary
  FROM {source} WHERE invoice_day <= ({ref_expr}) GROUP BY customer_id
),
{name}_r AS (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY recency DESC) + (count(*) OVER (PARTITION BY recency) - 1) / 2.0 AS rr,
    rank() OVER (ORDER BY frequency) + (count(*) OVER (PARTITION BY frequency) - 1) / 2.0 AS fr,
    rank() OVER (ORDER BY monetary) + (count(*) OVER (PARTITION BY monetary) - 1) / 2.0 AS mr
  FROM {name}_v
),
{name}_s AS (
  SELECT customer_id, recency, frequency, monetary,
    CAST(least(5, greatest(1, ceil(5 * rr / n))) AS INTEGER) AS r,
    CAST(least(5, greatest(1, ceil(5 * fr / n))) AS INTEGER) AS f,
    CAST(least(5, greatest(1, ceil(5 * mr / n))) AS INTEGER) AS m
  FROM {name}_r
),
{name} AS (
  SELECT *, CAST(floor((f + m) / 2.0 + 0.5) AS INTEGER) AS fm,
    CASE WHEN r >= 4 THEN CASE WHEN floor((f + m) / 2.0 + 0.5) >= 4 THEN 'Champions' ELSE 'Potential Loyalist' END
         WHEN r = 3 THEN CASE WHEN floor((f + m) / 2.0 + 0.5) >= 3 THEN 'Loyal' ELSE 'Need Attention' END
         ELSE CASE WHEN floor((f + m) / 2.0 + 0.5) >= 3 THEN 'At Risk' ELSE 'Hibernating' END END AS segment
  FROM {name}_s
)"""


END_SQL = "(SELECT max(invoice_day) FROM clean)"

RFM_SCORES_SQL = with_clean(
    "SELECT customer_id, recency, frequency, monetary, r, f, m, fm, segment FROM scored",
    _scored_ctes(END_SQL),
)

SEGMENT_PROFILE_SQL = with_clean(
    """SELECT a.segment, a.display_order, coalesce(count(s.customer_id), 0) AS customers,
  round(coalesce(CAST(sum(CAST(s.monetary AS DECIMAL(18,2))) AS DOUBLE), 0), 1) AS revenue,
  round(avg(s.recency), 1) AS mean_recency, round(avg(s.frequency), 1) AS mean_frequency,
  round(avg(s.monetary), 1) AS mean_monetary,
  round(100.0 * count(s.customer_id) / (SELECT count(*) FROM scored), 1) AS customer_share_pct,
  round(100.0 * coalesce(CAST(sum(CAST(s.monetary AS DECIMAL(18,2))) AS DOUBLE), 0)
        / (SELECT CAST(sum(CAST(monetary AS DECIMAL(18,2))) AS DOUBLE) FROM scored), 1) AS revenue_share_pct
FROM segment_actions a LEFT JOIN scored s ON s.segment = a.segment
GROUP BY a.segment, a.display_order ORDER BY a.display_order""",
    _scored_ctes(END_SQL),
)

_QUARTER_POINTS = f"""pts AS (
  SELECT CAST(date_trunc('quarter', {END_SQL}) - INTERVAL (3 * (i - 1)) MONTH - INTERVAL 1 DAY AS DATE) AS d, 7 - i AS idx
  FROM range(1, 8) t(i)
  UNION ALL SELECT {END_SQL}, 7
)"""


def _pairs_sql() -> str:
    parts = []
    for i in range(8):
        ref = f"(SELECT d FROM pts WHERE idx = {i})"
        parts.append(_scored_ctes(ref, f"p{i}"))
    pairs = " UNION ALL ".join(
        f"SELECT a.customer_id, (SELECT d FROM pts WHERE idx = {i}) AS from_date, "
        f"(SELECT d FROM pts WHERE idx = {i + 1}) AS to_date, a.segment AS from_segment, b.segment AS to_segment "
        f"FROM p{i} a JOIN p{i + 1} b USING (customer_id)"
        for i in range(7)
    )
    return _QUARTER_POINTS + ",\n" + ",\n".join(parts) + f",\npairs AS ({pairs})"


SEGMENT_STABILITY_SQL = with_clean(
    """SELECT from_date, to_date, count(*) AS common,
  round(100.0 * avg(CASE WHEN from_segment = to_segment THEN 1 ELSE 0 END), 1) AS same_pct
FROM pairs GROUP BY from_date, to_date""",
    _pairs_sql(),
)

TRANSITION_MATRIX_SQL = with_clean(
    """SELECT f.from_segment, t.to_segment, count(p.customer_id) AS pairs,
  100.0 * count(p.customer_id) / (SELECT count(*) FROM pairs q WHERE q.from_segment = f.from_segment) AS pct
FROM (SELECT DISTINCT from_segment FROM pairs) f
CROSS JOIN (SELECT unnest(['Champions', 'Loyal', 'Potential Loyalist', 'Need Attention', 'At Risk', 'Hibernating']) AS to_segment) t
LEFT JOIN pairs p ON p.from_segment = f.from_segment AND p.to_segment = t.to_segment
GROUP BY f.from_segment, t.to_segment""",
    _pairs_sql(),
)

SEGMENT_REVENUE_BY_MONTH_SQL = with_clean(
    """SELECT CAST(date_trunc('month', c.invoice_day) AS DATE) AS month, s.segment, count(DISTINCT c.customer_id) AS customers,
  CAST(sum(CAST(c.total_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM clean c JOIN scored s USING (customer_id) GROUP BY 1, 2""",
    _scored_ctes(END_SQL),
)

_POINT_SCORES = " UNION ALL ".join(f"SELECT customer_id, segment, {i} AS idx, (SELECT d FROM pts WHERE idx = {i}) AS d FROM p{i}" for i in range(8))

SEGMENT_HISTORY_SQL = with_clean(
    f"""SELECT customer_id, segment, min(d) AS valid_from,
  lead(min(d)) OVER (PARTITION BY customer_id ORDER BY min(d)) AS valid_to, CAST(count(*) AS INTEGER) AS points
FROM (SELECT *, idx - row_number() OVER (PARTITION BY customer_id, segment ORDER BY idx) AS run FROM ({_POINT_SCORES}))
GROUP BY customer_id, segment, run""",
    _pairs_sql(),
)

PRODUCT_SUGGESTIONS_SQL = with_clean(
    """SELECT s.customer_id, CAST(s.rank AS INTEGER) AS rank, s.stock_code, p.description AS standard_description, s.score
FROM ranked s LEFT JOIN names p USING (stock_code) WHERE s.rank <= 5""",
    _scored_ctes(END_SQL) + """,
basket AS (SELECT DISTINCT invoice, stock_code FROM clean),
sold AS (SELECT stock_code, count(*) AS n FROM basket GROUP BY 1),
together AS (SELECT a.stock_code AS p, b.stock_code AS q, count(*) AS n FROM basket a JOIN basket b USING (invoice) GROUP BY 1, 2),
bought AS (SELECT DISTINCT customer_id, stock_code FROM clean WHERE customer_id IN (SELECT customer_id FROM scored WHERE segment = 'Potential Loyalist')),
fitting AS (
  SELECT b.customer_id, t.q AS stock_code, round(sum(t.n / sqrt(x.n * y.n)), 6) AS score
  FROM bought b JOIN together t ON t.p = b.stock_code JOIN sold x ON x.stock_code = t.p JOIN sold y ON y.stock_code = t.q
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = t.q)
  GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rank FROM fitting WHERE score > 0),
named AS (SELECT stock_code, description, count(*) AS n FROM clean WHERE description IS NOT NULL GROUP BY 1, 2),
names AS (SELECT stock_code, arg_max(description, (n, description)) AS description FROM named GROUP BY 1)""",
)
