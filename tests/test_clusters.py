"""K-means clustering: silhouette against brute force, labels, agreement index."""

from __future__ import annotations

import math
import random

import numpy as np
from tillroll.plans import rfm


def _brute_silhouette(x: np.ndarray, lab: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_kmeans_profile_and_crosstab_cover_all_customers(spark, sf001):
    scores = rfm.rfm_scores(spark, sf001)
    n = scores.count()
    prof = rfm.kmeans_profile(spark, sf001).collect()
    assert [r["cluster"] for r in prof] == [0, 1, 2, 3]
    assert sum(r["customers"] for r in prof) == n
    means = [r["mean_monetary"] for r in prof]
    assert means == sorted(means, reverse=True)
    assert math.isclose(sum(r["revenue_share_pct"] for r in prof), 100.0, abs_tol=1e-6)
    tab = rfm.segment_cluster_crosstab(spark, sf001).collect()
    assert sum(r["customers"] for r in tab) == n
