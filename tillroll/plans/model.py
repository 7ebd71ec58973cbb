"""Churn-model job: snapshots, models, drift, back-test and the prioritised contact list."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, models, reasons, rfm, snapshots, star
from tillroll.params import DEFAULT, FEATURES, RetentionParams
from tillroll.plans.common import clean_lines, clean_table
from tillroll.plans.feed import merged_lines
from tillroll.plans.rfm import load_segments
from tillroll.session import materialise, new_run_folder
from tillroll.sources import tables
from tillroll.sources.sinks import read_table, save_table

TOP_COLUMNS = [
    "customer_id", "rank", "top500", "segment", "p_churn", "rev90_est", "rev_at_risk",
    "recency", "frequency", "monetary", "avg_gap", "is_uk",
]

T = TypeVar("T")
CUSTOMERS_AT_ONCE = 100_000  # up to which the horizons run side by side


@dataclass
class Inputs:
    """Clean lines and what every model step derives from them."""

    clean: DataFrame
    invoices: DataFrame
    running: DataFrame
    countries: DataFrame
    end: DataFrame


def inputs_of(clean: DataFrame) -> Inputs:
    invoices = materialise(rfm.invoice_days(clean))
    running = materialise(rfm.running_days(rfm.customer_days(invoices)))
    countries = materialise(star.customer_countries(invoices.groupBy("customer_id", "country").agg(F.sum("lines").alias("n"))))
    return Inputs(clean, invoices, running, countries, materialise(rfm.end_day(invoices)))


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return inputs_of(clean_table(spark, folder))


class Snapshots:
    """Features of every model snapshot of one horizon, computed once and checkpointed."""

    def __init__(self, inp: Inputs, params: RetentionParams, horizon: int | None = None):
        self.params = params
        self.horizon = params.churn_days if horizon is None else horizon
        self.dates = materialise(snapshots.model_snapshots(inp.end, params, self.horizon))
        self.features = materialise(
            snapshots.snapshot_features(inp.clean, inp.invoices, inp.running, inp.countries, self.dates, inp.end, params, self.horizon)
        )

    def rows(self, role: str, ks: tuple[int, ...] | None = None) -> DataFrame:
        d = self.dates.where(F.col("role") == role)
        if ks is not None:
            d = d.where(F.col("train_k").isin(*ks))
        return self.features.join(F.broadcast(d.select("snapshot").distinct()), "snapshot")

    def train(self, ks: tuple[int, ...]) -> DataFrame:
        return self.rows("train", ks)

    def earlier(self) -> DataFrame:
        return self.rows("earlier")

    def later(self) -> DataFrame:
        return self.rows("train", (0,))

    def latest(self) -> DataFrame:
        return self.rows("latest")


def _snaps(spark: SparkSession, folder: str, params: RetentionParams, horizon: int | None = None) -> Snapshots:
    return Snapshots(_inputs(spark, folder), params, horizon)


def snapshot_features(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return _snaps(spark, folder, params).features


def snapshot_profile(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return snapshots.snapshot_profile(_snaps(spark, folder, params).features)


def snapshot_overlap(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    s = _snaps(spark, folder, params)
    return snapshots.snapshot_overlap(s.earlier(), s.later())


def _split(s: Snapshots) -> DataFrame:
    return models.stratified_split(models.labelled(s.earlier()), s.params.test_share, s.params.seed)


def stratified_split(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return _split(_snaps(spark, folder, params))


@dataclass
class Comparison:
    metrics: DataFrame
    forest: PipelineModel


def compare_models(s: Snapshots) -> Comparison:
    """Fit both models on the earlier-year training rows; score held-out and later rows."""
    split = materialise(_split(s))
    earlier = models.labelled(s.earlier()).join(split.select("customer_id", "split"), "customer_id")
    train = earlier.where(F.col("split") == "train")
    test = earlier.where(F.col("split") == "test")
    later = models.labelled(s.later())
    n_train = train.count()
    fitted = {
        "logistic": models.fit(models.logistic(s.params, n_train), train),
        "forest": models.fit(models.forest(s.params), train),
    }
    parts = []
    for name, model in fitted.items():
        for period, rows in (("earlier", test), ("later", later)):
            parts.append(
                models.churn_probability(model, rows).select(
                    F.lit(name).alias("model"), F.lit(period).alias("period"), "customer_id", "churn", "p_churn"
                )
            )
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    metrics = models.classification_metrics(materialise(scored), ["model", "period"])
    return Comparison(metrics, fitted["forest"])


def model_metrics(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return compare_models(_snaps(spark, folder, params)).metrics


def drift_delta(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return models.drift_delta(model_metrics(spark, folder, params))


def feature_importance(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return models.feature_importance(spark, compare_models(_snaps(spark, folder, params)).forest)


def feature_psi(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    s = _snaps(spark, folder, params)
    return models.feature_psi(s.earlier(), s.later(), bins=params.psi_bins)


def backtest_scores(s: Snapshots) -> DataFrame:
    """Rows at END-H scored by a forest trained on the three older training snapshots."""
    ks = tuple(range(1, s.params.n_train_snapshots))
    model = models.fit(models.forest(s.params), s.train(ks))
    test = models.labelled(s.later())
    p = models.churn_probability(model, test).select("customer_id", "p_churn")
    return materialise(test.join(p, "customer_id").select("customer_id", "churn", "rev90_est", "p_churn"))


def top_k_backtest(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return models.backtest(backtest_scores(_snaps(spark, folder, params)), params.top_k)


def random_baseline(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    s = _snaps(spark, folder, params)
    return models.random_baseline(models.labelled(s.later()), params.top_k)


def capture_curve(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return models.capture_curve(backtest_scores(_snaps(spark, folder, params)), params.capture_ks)


def final_forest(s: Snapshots) -> PipelineModel:
    """The forest of all training snapshots, which scores the customers at END."""
    return models.fit(models.forest(s.params), s.train(tuple(range(s.params.n_train_snapshots))))


def churn_reasons(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT, out: str | None = None) -> DataFrame:
    """How much each feature raises or lowers the churn probability of each active customer at END.

    For whoever contacts the customers of the list. The forest is kept as ``churn_forest`` below ``out``.
    """
    s = _snaps(spark, folder, params)
    out = out or new_run_folder(spark, "churn-reasons")
    return reasons.churn_reasons(final_forest(s), s.latest(), FEATURES, f"{out}/churn_forest")


def score_latest(s: Snapshots, inp: Inputs) -> DataFrame:
    """Active customers at END scored by the final forest, ranked by risk."""
    model = final_forest(s)
    rows = s.latest()
    p = models.churn_probability(model, rows).select("customer_id", "p_churn")
    scored = materialise(rows.join(p, "customer_id"))
    ranked = models.rank_by_risk(scored, s.params.top_k)
    segments = rfm.rfm_scores(inp.running, inp.end).select("customer_id", "segment")
    r3 = [F.round(c, 3).alias(c) for c in ("p_churn", "rev90_est", "rev_at_risk", "monetary", "avg_gap")]
    out = ranked.join(segments, "customer_id", "left").select(
        "customer_id", "rank", "top500", "segment", *r3, "recency", "frequency", "is_uk"
    )
    return out.select(*TOP_COLUMNS)


def _top500(spark: SparkSession, folder: str, params: RetentionParams, horizon: int | None = None) -> DataFrame:
    inp = _inputs(spark, folder)
    return score_latest(Snapshots(inp, params, horizon), inp)


def churn_model_top500_table(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """The scored and ranked customers at END, without writing anything."""
    return _top500(spark, folder, params)


def top_summary(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT, out: str | None = None) -> DataFrame:
    """Figures of the contact list; its customers per segment are written as ``top500_segments``."""
    return write_summary(materialise(_top500(spark, folder, params)), out or new_run_folder(spark, "top-summary"))


def write_summary(scores: DataFrame, out: str) -> DataFrame:
    save_table(scores.where("top500").groupBy("segment").agg(F.count("*").alias("customers")), out, "top500_segments")
    return save_table(models.top_summary(scores), out, "top_summary")


def roi_estimate(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    return models.roi_estimate(_top500(spark, folder, params), params)


def per_horizon(inp: Inputs, params: RetentionParams, one: Callable[[int], T]) -> dict[int, T]:
    """What ``one`` returns for every sensitivity horizon.

    The horizons are independent jobs (snapshots, forests, ranking). Those of few
    customers run at once, so their small stages share the cluster. Those of many
    fill it alone, and run one after another: a forest keeps figures of every
    training row for each of its trees until it is fitted, in memory or on disk.
    """
    hs = list(params.sensitivity_horizons)
    few = inp.countries.count() <= CUSTOMERS_AT_ONCE
    with ThreadPoolExecutor(max_workers=len(hs) if few else 1) as pool:
        return dict(zip(hs, pool.map(one, hs)))


def _top_sets(inp: Inputs, params: RetentionParams) -> dict[int, DataFrame]:
    """The top-list customer ids at END for every sensitivity horizon."""

    def one(h: int) -> DataFrame:
        return materialise(score_latest(Snapshots(inp, params, h), inp).where("top500").select("customer_id"))

    return per_horizon(inp, params, one)


def list_overlap(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    sets = _top_sets(_inputs(spark, folder), params)
    main = sets[params.churn_days].withColumn("_main", F.lit(1))
    parts = []
    for h, ids in sets.items():
        parts.append(
            ids.join(main, "customer_id", "left").agg(
                F.count(F.lit(1)).alias("list_size"), F.count("_main").alias("overlap")
            ).select(F.lit(h).cast("int").alias("horizon"), "list_size", "overlap")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threshold_sensitivity(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """Per churn horizon: training rows and churn share, back-test AUC and captured risk, final list overlap."""
    return sensitivity_of(_inputs(spark, folder), params)


def sensitivity_of(inp: Inputs, params: RetentionParams = DEFAULT) -> DataFrame:
    """The threshold-sensitivity table over prepared inputs (see ``threshold_sensitivity``)."""

    def one(h: int):
        s = Snapshots(inp, params, h)
        train = models.labelled(s.train(tuple(range(params.n_train_snapshots))))
        bt = backtest_scores(s)
        auc = models.classification_metrics(bt.withColumn("g", F.lit(1)), ["g"]).select("roc_auc")
        risk = models.backtest(bt, params.top_k).where(F.col("strategy") == "risk").select(
            F.col("captured_pct").alias("risk_captured_pct")
        )
        ids = materialise(score_latest(s, inp).where("top500").select("customer_id"))
        stats = train.agg(F.count(F.lit(1)).alias("train_rows"), F.avg("churn").alias("train_churn_rate"))
        return materialise(stats.crossJoin(auc).crossJoin(risk)), ids

    results = per_horizon(inp, params, one)
    main_ids = results[params.churn_days][1].withColumn("_main", F.lit(1))
    out = None
    for h, (part, ids) in results.items():
        ov = ids.join(main_ids, "customer_id", "left").agg(
            F.count(F.lit(1)).alias("list_size"), F.count("_main").alias("overlap_with_main")
        )
        one_row = part.crossJoin(ov).select(F.lit(h).cast("int").alias("horizon"), "*")
        out = one_row if out is None else out.unionByName(one_row)
    return out


def run_model_job(inp: Inputs, out: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """Write metrics, drift, PSI, importance, back-test, capture curve, scores and the top list."""
    spark = inp.clean.sparkSession
    s = Snapshots(inp, params)
    save_table(s.features, out, "snapshot_features")
    cmp = compare_models(s)
    metrics = save_table(cmp.metrics, out, "model_metrics")
    save_table(
        metrics.unpivot(["model", "period"], list(models.METRICS), "metric", "value"), out, "model_metrics_long"
    )
    save_table(models.drift_delta(metrics), out, "drift_delta")
    save_table(models.feature_importance(spark, cmp.forest), out, "feature_importance")
    save_table(models.feature_psi(s.earlier(), s.later(), bins=params.psi_bins), out, "feature_psi")
    bt = backtest_scores(s)
    save_table(models.backtest(bt, params.top_k), out, "top_k_backtest")
    save_table(models.capture_curve(bt, params.capture_ks), out, "capture_curve")
    scores = save_table(score_latest(s, inp), out, "churn_scores")
    write_summary(scores, out)
    save_table(models.roi_estimate(scores, params), out, "roi_estimate")
    return save_table(scores.where("top500").orderBy("rank"), out, "churn_top500")


def churn_model_top500(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """Churn-model job over a folder of input tables; returns the full scores table."""
    out = new_run_folder(spark, "model")
    clean = save_table(clean_lines(spark, folder), out, "clean_retail")
    run_model_job(inputs_of(clean), out, params)
    return read_table(spark, out, "churn_scores")


def refresh_scores(clean: DataFrame, out: str, params: RetentionParams = DEFAULT, inp: Inputs | None = None) -> DataFrame:
    """Score the customers of ``clean`` and replace the scores and the contact list of the run in ``out``.

    Fails before any model is trained if the run's segment table is missing or belongs to other lines.
    ``inp`` are the ``inputs_of`` the clean lines, if they are at hand.
    """
    load_segments(clean.sparkSession, out, clean)
    inp = inp or inputs_of(clean)
    scores = save_table(score_latest(Snapshots(inp, params), inp), out, "churn_scores")
    save_table(scores.where("top500").orderBy("rank"), out, "churn_top500")
    return scores


def refresh_contact_list(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT, out: str | None = None) -> DataFrame:
    """Merge the feed, score again, and tell who enters, stays on or leaves the contact list and who has bought since.

    One row per customer on the old or the new list. The new scores and list replace the old ones in ``out``.
    """
    out = out or new_run_folder(spark, "contacts")
    states = []
    for raw in (tables.retail_lines(spark, folder), merged_lines(spark, folder)):
        # stored by column, as each step reads only a few of them
        clean = save_table(cleaning.clean_lines(raw, tables.service_codes(spark, folder)), out, "clean_retail")
        inp = inputs_of(clean)
        scores = rfm.rfm_scores(inp.running, inp.end)
        segments = save_table(scores.withColumnRenamed("ref_day", "reference_date"), out, "customer_segments")
        refresh_scores(clean, out, params, inp)
        states.append((clean, segments, read_table(spark, out, "churn_top500")))
    return models.list_changes(*states)


def churn_rate_by_country(spark: SparkSession, folder: str, params: RetentionParams = DEFAULT) -> DataFrame:
    """Churn rate of the active customers per country at the main labelled snapshot (END minus H)."""
    inp = _inputs(spark, folder)
    rows = Snapshots(inp, params).later().select("customer_id", "churn").join(inp.countries, "customer_id", "left")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churn").cast("long").alias("churned")
    ).select("country", "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"))


# ---- DuckDB SQL --------------------------------------------------------------

_SNAPSHOT_CTES = """e AS (SELECT max(invoice_day) AS end_day FROM clean),
snaps AS (
  SELECT CAST(end_day - CAST(90 + 91 * k AS INTEGER) AS DATE) AS s FROM e, range(0, 4) t(k)
  UNION SELECT CAST((end_day - 90) - INTERVAL 12 MONTH AS DATE) FROM e
  UNION SELECT end_day FROM e
),
w AS (SELECT s.s, c.* FROM snaps s JOIN clean c ON c.invoice_day <= s.s AND c.invoice_day > s.s - 270),
f AS (
  SELECT s AS snapshot, customer_id, CAST(s - max(invoice_day) AS INTEGER) AS recency,
    count(DISTINCT invoice) AS frequency, CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS monetary,
    count(DISTINCT stock_code) AS n_products, CAST(s - min(invoice_day) AS INTEGER) AS tenure,
    max(invoice_day) AS last_d, min(invoice_day) AS first_d, count(DISTINCT invoice_day) AS nd,
    count(DISTINCT CASE WHEN invoice_day > s - 90 THEN invoice END) AS freq_90,
    coalesce(CAST(sum(CASE WHEN invoice_day > s - 90 THEN CAST(total_price AS DECIMAL(18,2)) END) AS DOUBLE), 0) AS monetary_90
  FROM w GROUP BY s, customer_id
),
g AS (
  SELECT *, monetary / frequency AS aov,
    CASE WHEN nd > 1 THEN (last_d - first_d) / (nd - 1) ELSE 270.0 END AS avg_gap
  FROM f WHERE recency <= 180
),
features AS (
  SELECT snapshot, customer_id, recency, frequency, monetary, aov, n_products, tenure, avg_gap,
    recency / greatest(avg_gap, 1) AS recency_ratio, freq_90, monetary_90, freq_90 / frequency AS freq_share_90,
    CASE WHEN d.country = 'United Kingdom' THEN 1 ELSE 0 END AS is_uk,
    monetary / greatest(tenure + 1, 90) * 90 AS rev90_est,
    CASE WHEN snapshot + 90 > (SELECT end_day FROM e) THEN NULL
         WHEN EXISTS (SELECT 1 FROM clean c WHERE c.customer_id = g.customer_id
                      AND c.invoice_day > g.snapshot AND c.invoice_day <= g.snapshot + 90) THEN 0 ELSE 1 END AS churn
  FROM g LEFT JOIN dim_customer d USING (customer_id)
)"""


def _with_snapshots(body: str) -> str:
    from tillroll.plans.star import with_star

    return with_star(body, _SNAPSHOT_CTES)


SNAPSHOT_FEATURES_SQL = _with_snapshots("SELECT * FROM features")

SNAPSHOT_PROFILE_SQL = _with_snapshots(
    "SELECT snapshot, count(*) AS customers, avg(churn) AS churn_rate FROM features GROUP BY snapshot"
)

SNAPSHOT_OVERLAP_SQL = _with_snapshots(
    """SELECT earlier_customers, later_customers, common, common / later_customers AS share_of_later FROM (
  SELECT count(a.customer_id) AS earlier_customers, count(b.customer_id) AS later_customers,
         count(CASE WHEN a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL THEN 1 END) AS common
  FROM (SELECT customer_id FROM features WHERE snapshot = (SELECT CAST((end_day - 90) - INTERVAL 12 MONTH AS DATE) FROM e)) a
  FULL JOIN (SELECT customer_id FROM features WHERE snapshot = (SELECT end_day - 90 FROM e)) b USING (customer_id)
)"""
)

CHURN_RATE_BY_COUNTRY_SQL = _with_snapshots(
    """SELECT d.country, count(*) AS customers, sum(churn) AS churned, sum(churn) / count(*) AS churn_rate
FROM features x LEFT JOIN dim_customer d USING (customer_id)
WHERE snapshot = (SELECT end_day - 90 FROM e) GROUP BY d.country"""
)

RANDOM_BASELINE_SQL = _with_snapshots(
    """SELECT CAST(least(500, count(*)) AS INTEGER) AS k, count(*) AS n, avg(churn) AS precision_churn,
  least(500, count(*)) / count(*) * sum(churn * rev90_est) AS captured_loss, 100.0 * least(500, count(*)) / count(*) AS captured_pct
FROM features WHERE snapshot = (SELECT end_day - 90 FROM e)"""
)
