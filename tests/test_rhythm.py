"""The rhythm fit finds the maximum of the likelihood as written with gamma and beta functions."""

from __future__ import annotations

from math import exp, lgamma, log

import numpy as np
import pytest

from tillroll.operators import rhythm

DAYS = 90


def beta(a, b):
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def likelihoods(x, t, age, r, k, a, b):
    """Chances of a history with the customer still there, and gone after the last purchase."""
    c = lgamma(r + x) - lgamma(r) + r * log(k) - beta(a, b)
    here = exp(c + beta(a, b + x) - (r + x) * log(k + age))
    return here, exp(c + beta(a + 1, b + x - 1) - (r + x) * log(k + t)) if x else 0.0


def simulated(n, r, k, a, b, seed):
    """Made-up purchase days: gamma rates, beta chances to leave after each purchase."""
    rng = np.random.default_rng(seed)
    rows = []
    for customer in range(n):
        age, rate, leave = int(rng.integers(100, 700)), rng.gamma(r, 1 / k), rng.beta(a, b)
        days, now = {0}, 0.0
        while True:
            now += rng.exponential(1 / rate)
            if now > age:
                break
            days.add(int(now))
            if rng.random() < leave:
                break
        rows.append((customer, len(days) - 1, max(days), age))
    return rows


def test_fit_is_a_maximum_and_scores_follow_the_formula(spark):
    rows = simulated(1500, 0.8, 40.0, 0.7, 3.0, seed=3)
    history = spark.createDataFrame(rows, "customer_id BIGINT, repeats BIGINT, span INT, age INT")
    fitted = rhythm.fit_rhythm(history)

    def total(params):
        return sum(log(sum(likelihoods(x, t, age, *params))) for _, x, t, age in rows)

    best = (fitted.r, fitted.k, fitted.a, fitted.b)
    assert total(best) == pytest.approx(fitted.log_likelihood, abs=1e-6)
    assert total(best) >= total((0.8, 40.0, 0.7, 3.0))
    for i in range(4):
        for factor in (0.5, 0.97, 1.03, 2.0):
            assert total([p * (factor if i == j else 1) for j, p in enumerate(best)]) < total(best)
    for s in rhythm.rhythm_scores(history, fitted, DAYS).collect():
        here, gone = likelihoods(s.repeats, s.span, s.age, *best)
        alive = here / (here + gone)
        assert s.p_alive == pytest.approx(alive, abs=1e-9)
        none_due = ((fitted.k + s.age) / (fitted.k + s.age + DAYS)) ** (fitted.r + s.repeats)
        assert s.p_churn == pytest.approx(1 - alive * (1 - none_due), abs=1e-9)


def test_limit_counts_where_nobody_leaves(spark):
    """All buy every tenth day up to the end: rates are equal and nobody leaves, both of which lie at infinity."""
    rows = [(i, 20 + i % 5, 10 * (20 + i % 5), 10 * (20 + i % 5)) for i in range(50)]
    history = spark.createDataFrame(rows, "customer_id BIGINT, repeats BIGINT, span INT, age INT")
    fitted = rhythm.fit_rhythm(history)
    assert fitted.r / fitted.k == pytest.approx(0.1, rel=0.01)
    assert all(s.p_alive > 0.999 and s.p_churn == pytest.approx(exp(-9), abs=0.001)
               for s in rhythm.rhythm_scores(history, fitted, DAYS).collect())


def test_no_customers(spark):
    assert rhythm.fit_rhythm(spark.createDataFrame([], "customer_id BIGINT, repeats BIGINT, span INT, age INT")) is None
