"""Horizons of few customers are computed side by side, those of many one after another."""

from __future__ import annotations

import threading
import time

import pytest

from tillroll.params import DEFAULT
from tillroll.plans import model


@pytest.mark.parametrize(("limit", "most"), [(10, 3), (9, 1)])
def test_horizons_of_many_customers_run_alone(spark, monkeypatch, limit, most):
    monkeypatch.setattr(model, "CUSTOMERS_AT_ONCE", limit)
    lock, running, seen = threading.Lock(), [], []

    def one(horizon):
        with lock:
            running.append(horizon)
            seen.append(len(running))
        time.sleep(0.5)
        with lock:
            running.remove(horizon)
        return 2 * horizon

    inputs = model.Inputs(None, None, None, spark.range(10), None)
    assert model.per_horizon(inputs, DEFAULT, one) == {60: 120, 90: 180, 120: 240}
    assert max(seen) == most
