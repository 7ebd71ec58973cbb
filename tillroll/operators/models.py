"""Churn models on snapshot features: split, fit, score, evaluate, back-test, drift.

Models are MLlib estimators (distributed training); metrics are Spark
aggregates. ROC AUC comes from exact tie-averaged ranks of the scores
(Mann-Whitney), so it is exact at any size without binning. Top-k lists use
ordered limits, which keep only k rows per partition before merging.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import exact_quantiles, value_ranks
from tillroll.params import FEATURES, RetentionParams
from tillroll.session import materialise

ROWS_PER_PART = 200_000  # of training rows


def stratified_split(rows: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Label each row 'train' or 'test' so that each churn class sends round(share*count) to test.

    Rows are ordered inside their class by a seeded hash of the customer id;
    the exact distributed ranks of that hash pick the test rows, so the split
    is reproducible for a seed and never sorts a class in one task.
    """
    keyed = rows.select("customer_id", "churn", F.xxhash64("customer_id", F.lit(seed)).alias("_h"))
    ranks = value_ranks(keyed, "_h", ["churn"]).select("churn", "_h", "avg_rank", "n")
    split = F.when(F.col("avg_rank") <= F.floor(F.col("n") * test_share + 0.5), "test").otherwise("train")
    return keyed.join(ranks, ["churn", "_h"]).select("customer_id", F.col("churn").cast("int").alias("churn"), split.alias("split"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def forest(params: RetentionParams) -> Pipeline:
    rf = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=params.rf_trees, maxDepth=params.rf_depth,
        minInstancesPerNode=params.rf_min_leaf, featureSubsetStrategy="sqrt", seed=params.seed,
        maxBins=params.rf_bins,
        # more node statistics per pass and cached node ids: fewer passes over the rows per tree level
        maxMemoryInMB=1024, cacheNodeIds=True,
    )
    return Pipeline(stages=[_assembler(), rf])


def logistic(params: RetentionParams, n_train: int) -> Pipeline:
    """log(1+x) of the features, standardised, L2 logistic regression.

    An inverse strength C on the summed loss equals ``regParam = 1/(C*n)`` on
    MLlib's mean loss.
    """
    logs = ", ".join(f"log1p(greatest(CAST({c} AS DOUBLE), 0.0)) AS {c}" for c in FEATURES)
    keep = "label, customer_id, churn"
    lr = LogisticRegression(
        labelCol="label", featuresCol="features", regParam=1.0 / (params.lr_inverse_strength * max(n_train, 1)),
        elasticNetParam=0.0, maxIter=params.lr_max_iter, tol=1e-9, standardization=False,
    )
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT {keep}, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        lr,
    ])


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("churn").isNotNull()).withColumn("label", F.col("churn").cast("double"))


def in_few_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in no more parts than run at once, unless these would be large.

    For every level of a forest each part sends figures of all tree nodes, however few rows it has.
    """
    most = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_PART))
    return rows.coalesce(most)


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    return pipeline.fit(in_few_parts(labelled(rows)))


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_churn``, the model's probability of class 1."""
    scored = model.transform(rows.withColumn("label", F.coalesce(F.col("churn").cast("double"), F.lit(0.0))))
    p = vector_to_array("probability")[1]
    return scored.select("customer_id", F.col("churn").cast("int").alias("churn"), p.alias("p_churn"))


def classification_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per group, rounded to 3 decimals."""
    groups = list(groups)
    pred = (F.col("p_churn") >= 0.5).cast("int")
    counts = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(((pred == 1) & (F.col("churn") == 1)).cast("long")).alias("tp"),
        F.sum(((pred == 1) & (F.col("churn") == 0)).cast("long")).alias("fp"),
        F.sum(((pred == 0) & (F.col("churn") == 1)).cast("long")).alias("fn"),
        F.sum(((pred == 0) & (F.col("churn") == 0)).cast("long")).alias("tn"),
    )
    ranks = value_ranks(scored, "p_churn", groups).select(*groups, "p_churn", "avg_rank")
    pos_ranks = scored.where(F.col("churn") == 1).join(ranks, [*groups, "p_churn"]).groupBy(*groups).agg(
        F.sum("avg_rank").alias("rank_sum")
    )
    m = counts.join(pos_ranks, groups, "left")
    npos = F.col("tp") + F.col("fn")
    nneg = F.col("fp") + F.col("tn")
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    recall = F.when(npos > 0, F.col("tp") / npos).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    auc = F.try_divide(F.col("rank_sum") - npos * (npos + 1) / 2.0, npos * nneg)  # null where all rows are of one class
    return m.select(
        *groups,
        F.round((F.col("tp") + F.col("tn")) / F.col("n"), 3).alias("accuracy"),
        F.round(precision, 3).alias("precision"),
        F.round(recall, 3).alias("recall"),
        F.round(f1, 3).alias("f1"),
        F.round(auc, 3).alias("roc_auc"),
    )


METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def drift_delta(metrics: DataFrame) -> DataFrame:
    """Later minus earlier value of each metric, per model."""
    later = metrics.where(F.col("period") == "later").select("model", *[F.col(m).alias(f"_l_{m}") for m in METRICS])
    earlier = metrics.where(F.col("period") == "earlier").select("model", *[F.col(m).alias(f"_e_{m}") for m in METRICS])
    j = later.join(earlier, "model")
    return j.select("model", *[F.round(F.col(f"_l_{m}") - F.col(f"_e_{m}"), 3).alias(m) for m in METRICS])


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Normalised mean impurity decrease per feature of a fitted forest pipeline (12 rows)."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(f, round(v / total, 3)) for f, v in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE")


def feature_psi(base: DataFrame, actual: DataFrame, max_distinct: int = 10, bins: int = 10) -> DataFrame:
    """Population stability index of each feature between two snapshots.

    Few distinct base values: one bin per value seen in either period. Otherwise
    the base deciles (exact, linear interpolation) cut the axis; repeated edges
    merge and the outer edges open to infinity.
    """

    def long(df: DataFrame, period: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])
        return df.select(F.lit(period).alias("period"), F.explode(pairs).alias("_p")).select("period", "_p.feature", "_p.value")

    both = long(base, "base").unionByName(long(actual, "actual"))
    sizes = both.groupBy("period").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.select("period", (F.col("_rows") / len(FEATURES)).alias("rows"))
    base_long = both.where(F.col("period") == "base")
    distinct = base_long.groupBy("feature").agg(F.count_distinct("value").alias("_nd"))
    probs = [i / bins for i in range(bins + 1)]
    edges = exact_quantiles(base_long, "value", probs, ["feature"]).groupBy("feature").agg(
        F.array_sort(F.collect_set("quantile")).alias("_edges")
    )
    plan = distinct.join(edges, "feature").select(
        "feature",
        (F.col("_nd") <= max_distinct).alias("_by_value"),
        F.when(F.size("_edges") > 2, F.slice("_edges", 2, F.size("_edges") - 2)).otherwise(F.array().cast("array<double>")).alias("_inner"),
        (F.size("_edges") - 1).alias("_nbins"),
    )
    binned = both.join(F.broadcast(plan), "feature").select(
        "period",
        "feature",
        "_by_value",
        "_nbins",
        F.when(F.col("_by_value"), F.col("value")).otherwise(
            F.size(F.filter("_inner", lambda e: e <= F.col("value"))).cast("double")
        ).alias("bin"),
    )
    counts = binned.groupBy("feature", "_by_value", "_nbins", "bin").pivot("period", ["base", "actual"]).agg(F.count(F.lit(1)))
    base_rows = sizes.where(F.col("period") == "base").select(F.col("rows").alias("_nb"))
    act_rows = sizes.where(F.col("period") == "actual").select(F.col("rows").alias("_na"))
    shares = counts.crossJoin(base_rows).crossJoin(act_rows).select(
        "feature",
        "_by_value",
        "_nbins",
        F.greatest(F.coalesce("base", F.lit(0)) / F.col("_nb"), F.lit(1e-4)).alias("b"),
        F.greatest(F.coalesce("actual", F.lit(0)) / F.col("_na"), F.lit(1e-4)).alias("a"),
    )
    per = shares.groupBy("feature", "_by_value", "_nbins").agg(
        F.sum((F.col("a") - F.col("b")) * F.log(F.col("a") / F.col("b"))).alias("_psi"),
        F.count(F.lit(1)).alias("_seen"),
    )
    nbins = F.when(F.col("_by_value"), F.col("_seen")).otherwise(F.col("_nbins")).cast("int")
    psi = F.when(nbins < 2, F.lit(0.0)).otherwise(F.col("_psi"))
    r = F.round(psi, 3)
    band = F.when(r <= 0.1, "stable").when(r <= 0.25, "moderate").otherwise("large")
    return per.select("feature", psi.alias("psi"), nbins.alias("bins"), band.alias("band"))


def strategy_order(strategy: str) -> list:
    """Sort order of a contact-list strategy: its score descending, ties by customer id."""
    score = {
        "probability": F.col("p_churn"),
        "value": F.col("rev90_est"),
        "risk": F.col("p_churn") * F.col("rev90_est"),
    }[strategy]
    return [score.desc(), F.col("customer_id").asc()]


def top_rows(scored: DataFrame, strategy: str, k: int) -> DataFrame:
    """The first ``k`` rows under a strategy's order with their position ``pos`` (1-based).

    The ordered limit keeps k rows per partition; only k rows are ranked.
    """
    order = strategy_order(strategy)
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def backtest(scored: DataFrame, k: int) -> DataFrame:
    """Per strategy: mean churn and captured lost revenue of the top-k list; 'random' in expectation."""
    lost = (F.col("churn") * F.col("rev90_est"))
    base = scored.withColumn("lost", lost)
    totals = base.agg(F.count(F.lit(1)).alias("n"), F.sum("lost").alias("total_lost"), F.avg("churn").alias("mean_churn"))
    parts = []
    for name in ("probability", "value", "risk"):
        parts.append(
            top_rows(base, name, k).agg(F.avg("churn").alias("precision_churn"), F.sum("lost").alias("captured_loss"))
            .select(F.lit(name).alias("strategy"), "precision_churn", "captured_loss")
        )
    picked = parts[0].unionByName(parts[1]).unionByName(parts[2]).crossJoin(totals)
    known = picked.select("strategy", "precision_churn", "captured_loss", (100.0 * F.col("captured_loss") / F.col("total_lost")).alias("captured_pct"))
    kk = F.least(F.lit(k), F.col("n"))
    random = totals.select(
        F.lit("random").alias("strategy"),
        F.col("mean_churn").alias("precision_churn"),
        (kk / F.col("n") * F.col("total_lost")).alias("captured_loss"),
        (100.0 * kk / F.col("n")).alias("captured_pct"),
    )
    return random.unionByName(known)


def random_baseline(scored: DataFrame, k: int) -> DataFrame:
    base = scored.withColumn("lost", F.col("churn") * F.col("rev90_est"))
    t = base.agg(F.count(F.lit(1)).alias("n"), F.avg("churn").alias("precision_churn"), F.sum("lost").alias("total_lost"))
    kk = F.least(F.lit(k), F.col("n"))
    return t.select(
        kk.cast("int").alias("k"), F.col("n").cast("long").alias("n"), "precision_churn",
        (kk / F.col("n") * F.col("total_lost")).alias("captured_loss"), (100.0 * kk / F.col("n")).alias("captured_pct"),
    )


def capture_curve(scored: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Share of lost revenue in the top k rows per strategy for each k <= n."""
    base = scored.withColumn("lost", F.col("churn") * F.col("rev90_est"))
    totals = base.agg(F.count(F.lit(1)).alias("n"), F.sum("lost").alias("total_lost"))
    kmax = max(ks)
    ks_df = base.sparkSession.createDataFrame([(int(k),) for k in ks], "k INT")
    parts = []
    for name in ("probability", "value", "risk"):
        top = top_rows(base, name, kmax)
        w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = top.select("pos", F.sum("lost").over(w).alias("cum_lost"))
        parts.append(
            cum.join(F.broadcast(ks_df), F.col("pos") == F.col("k")).select(F.lit(name).alias("strategy"), "k", "cum_lost")
        )
    known = parts[0].unionByName(parts[1]).unionByName(parts[2]).crossJoin(totals).select(
        "strategy", "k", (100.0 * F.col("cum_lost") / F.col("total_lost")).alias("captured_pct"), "n"
    )
    random = ks_df.crossJoin(totals).select(F.lit("random").alias("strategy"), "k", (100.0 * F.col("k") / F.col("n")).alias("captured_pct"), "n")
    return known.unionByName(random).where(F.col("k") <= F.col("n")).select("strategy", F.col("k").cast("int").alias("k"), "captured_pct")


def rank_by_risk(scored: DataFrame, top_k: int) -> DataFrame:
    """Rank all scored rows by revenue at risk (descending, ties by customer id).

    The rank is a global row number; rows are range-partitioned on the order
    and numbered within each partition plus the counts of earlier partitions,
    so no single task sorts the whole table.
    """
    risk = F.round(F.col("p_churn") * F.col("rev90_est"), 3)
    keyed = scored.withColumn("rev_at_risk", risk).withColumn("_neg", -F.col("rev_at_risk"))
    parts = max(1, keyed.sparkSession.sparkContext.defaultParallelism)
    ranged = keyed.repartitionByRange(parts, "_neg", "customer_id").sortWithinPartitions("_neg", "customer_id")
    # ids of sorted rows are (partition << 33) + position; they are only stable
    # within one evaluation, so the numbered rows are checkpointed before the
    # per-partition counts are taken from them
    numbered = materialise(ranged.withColumn("_id", F.monotonically_increasing_id()))
    local = numbered.withColumn("_pid", F.shiftright("_id", 33)).withColumn(
        "_rn", F.col("_id") - F.shiftleft(F.col("_pid"), 33) + 1
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    ranked = local.join(F.broadcast(offsets), "_pid").withColumn("rank", (F.col("_off") + F.col("_rn")).cast("int"))
    return ranked.withColumn("top500", F.col("rank") <= top_k).drop("_neg", "_pid", "_rn", "_off", "_id")


def list_changes(old: tuple[DataFrame, DataFrame, DataFrame], new: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """One row per customer on either contact list, with both ranks and segments and what was bought after the old data end.

    Each state has clean lines, a segment per customer, and the list. Lines dated
    up to the old end don't count as bought since, even if they came later.
    """
    on_list = [state[2].select("customer_id", F.col("rank").alias(f"{age}_rank")) for age, state in (("old", old), ("new", new))]
    listed = on_list[0].join(on_list[1], "customer_id", "full")
    for age, state in (("old", old), ("new", new)):
        listed = listed.join(state[1].select("customer_id", F.col("segment").alias(f"{age}_segment")), "customer_id", "left")
    end = old[0].agg(F.max("invoice_day").alias("end"))  # one row
    later = new[0].join(F.broadcast(end), F.col("invoice_day") > F.col("end"))
    invoices = later.groupBy("customer_id", "invoice").agg(F.sum(F.col("total_price").cast("decimal(18,2)")).alias("value"))
    since = invoices.groupBy("customer_id").agg(F.count("*").alias("invoices"), F.sum("value").cast("double").alias("revenue"))
    change = F.when(F.col("old_rank").isNull(), "enters").when(F.col("new_rank").isNull(), "leaves").otherwise("stays")
    return listed.join(since, "customer_id", "left").select(
        "customer_id", "old_rank", "new_rank", change.alias("change"), "old_segment", "new_segment",
        F.coalesce("invoices", F.lit(0)).alias("invoices_since"), F.coalesce("revenue", F.lit(0.0)).alias("revenue_since"))


def top_summary(ranked: DataFrame) -> DataFrame:
    total = ranked.agg(F.sum("rev_at_risk").alias("_all"))
    top = ranked.where("top500").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rev_at_risk").alias("risk_total"),
        F.avg("p_churn").alias("mean_p_churn"), F.avg("rev90_est").alias("mean_rev90_est"),
    )
    return top.crossJoin(total).select(
        "customers", "risk_total", (100.0 * F.col("risk_total") / F.col("_all")).alias("risk_share_pct"), "mean_p_churn", "mean_rev90_est"
    )


def roi_estimate(ranked: DataFrame, params: RetentionParams) -> DataFrame:
    cost = float(params.cost_per_customer * params.top_k)
    top = ranked.where("top500").agg(F.sum("rev_at_risk").alias("_risk"))
    saved = F.lit(params.save_rate) * F.coalesce(F.col("_risk"), F.lit(0.0))
    return top.select(F.lit(cost).alias("cost"), saved.alias("saved"), ((saved * params.gross_margin - cost) / cost).alias("roi"))
