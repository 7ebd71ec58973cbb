"""Churn models: split, metrics, PSI, back-test and the ranked list obey their rules.

Model outputs depend on fitted models, so these tests check laws and compare
the exact parts (split counts, AUC, value and random strategies, PSI bins)
with brute-force computations in pandas.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import models
from tillroll.params import FEATURES
from tillroll.plans import model


@pytest.fixture(scope="module")
def snaps(spark, sf001):
    return model._snaps(spark, sf001, model.DEFAULT)


def test_split_keeps_churn_share_and_is_reproducible(spark, snaps):
    a = model._split(snaps).toPandas()
    b = model._split(snaps).toPandas()
    assert a.sort_values("customer_id").equals(b.sort_values("customer_id"))
    for churn, part in a.groupby("churn"):
        assert abs((part["split"] == "test").sum() - 0.3 * len(part)) <= 1


def test_auc_equals_pairwise_count(spark):
    rng = np.random.default_rng(5)
    p = np.round(rng.random(300), 2)  # rounding creates ties
    y = (rng.random(300) < p).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"g": 1, "customer_id": range(300), "churn": y, "p_churn": p}))
    got = models.classification_metrics(df, ["g"]).first()["roc_auc"]
    pos, neg = p[y == 1], p[y == 0]
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got == round(pairs / (len(pos) * len(neg)), 3)


def test_metrics_in_unit_range(spark, sf001):
    rows = model.model_metrics(spark, sf001).collect()
    assert {(r["model"], r["period"]) for r in rows} == {
        (m, p) for m in ("logistic", "forest") for p in ("earlier", "later")
    }
    for r in rows:
        for m in models.METRICS:
            assert 0.0 <= r[m] <= 1.0


def test_psi_matches_pandas(spark, snaps):
    got = {r["feature"]: r for r in models.feature_psi(snaps.earlier(), snaps.later()).collect()}
    base, act = snaps.earlier().toPandas(), snaps.later().toPandas()
    assert set(got) == set(FEATURES)
    for f in FEATURES:
        b, a = base[f].astype(float), act[f].astype(float)
        if b.nunique() <= 10:
            cats = sorted(set(b) | set(a))
            bs = np.array([(b == c).mean() for c in cats])
            as_ = np.array([(a == c).mean() for c in cats])
            nb = len(cats)
        else:
            edges = np.unique(np.quantile(b, np.linspace(0, 1, 11)))
            inner = edges[1:-1]
            bs = np.bincount(np.searchsorted(inner, b, side="right"), minlength=len(edges) - 1) / len(b)
            as_ = np.bincount(np.searchsorted(inner, a, side="right"), minlength=len(edges) - 1) / len(a)
            nb = len(edges) - 1
        bs, as_ = np.maximum(bs, 1e-4), np.maximum(as_, 1e-4)
        psi = float(((as_ - bs) * np.log(as_ / bs)).sum()) if nb >= 2 else 0.0
        assert got[f]["bins"] == nb, f
        assert math.isclose(got[f]["psi"], psi, rel_tol=1e-9, abs_tol=1e-12), f


def test_backtest_value_and_random_rows_are_exact(spark, snaps):
    scored = model.backtest_scores(snaps)
    got = {r["strategy"]: r for r in models.backtest(scored, 500).collect()}
    pdf = scored.toPandas()
    pdf["lost"] = pdf["churn"] * pdf["rev90_est"]
    top = pdf.sort_values(["rev90_est", "customer_id"], ascending=[False, True]).head(500)
    assert math.isclose(got["value"]["captured_loss"], top["lost"].sum(), rel_tol=1e-9)
    k = min(500, len(pdf))
    assert math.isclose(got["random"]["captured_pct"], 100.0 * k / len(pdf))
    curve = models.capture_curve(scored, (50, 100, 150)).toPandas()
    for _, part in curve.groupby("strategy"):
        assert list(part.sort_values("k")["captured_pct"]) == sorted(part["captured_pct"])


def test_ranked_list_laws(spark, sf001):
    out = model.churn_model_top500_table(spark, sf001).toPandas().sort_values("rank")
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    assert (out["rev_at_risk"].diff().dropna() <= 1e-9).all()
    assert out["p_churn"].between(0, 1).all()
    assert out["top500"].sum() == min(500, len(out))


def test_global_rank_is_a_total_order_over_many_partitions(spark):
    from pyspark.sql import functions as F

    # many ties in revenue at risk; the rank must still be 1..n by (risk desc, id asc)
    df = spark.range(50000).select(
        F.col("id").alias("customer_id"),
        F.rand(1).alias("p_churn"),
        F.floor(F.rand(2) * 20).cast("double").alias("rev90_est"),
    ).repartition(13)
    r = models.rank_by_risk(df, 500).toPandas()
    want = r.sort_values(["rev_at_risk", "customer_id"], ascending=[False, True])
    assert list(want["rank"]) == list(range(1, len(r) + 1))
    assert r["top500"].sum() == 500


def test_metrics_of_a_period_with_one_class(spark):
    scored = spark.createDataFrame([("later", 1, 0.9), ("later", 1, 0.2)], "period string, churn int, p_churn double")
    row = models.classification_metrics(scored, ["period"]).first()
    assert row["roc_auc"] is None and row["accuracy"] == 0.5 and row["precision"] == 1.0


def test_a_forest_is_fitted_in_no_more_parts_than_run_at_once(spark, monkeypatch):
    rows = spark.range(0, 1000, 1, 100)
    assert models.in_few_parts(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(models, "ROWS_PER_PART", 50)
    assert models.in_few_parts(rows).rdd.getNumPartitions() == 20
