"""Whether silent customers are still customers, judged by their own buying rhythm (BG/NBD model).

Each customer buys at a steady rate of their own and may leave for good after
any purchase day. Rates follow a gamma distribution (shape r, scale k) over
the customers, the chances of leaving a beta distribution (a, b). These four
numbers are fitted to all customers by maximum likelihood.

Every gamma and beta function of the likelihood is part of a ratio, and such a
ratio is a product over the repeat purchases. So the likelihood of one customer
needs logarithms only, and the parts that depend on the number of repeats alone
need only the number of customers per repeat count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialise

BOUND = 15.0  # of the logarithm of a parameter: a maximum at infinity or zero is taken there
STARTS = 4
LONGEST_STEP = 2.0
DAMPING = (0.0, 0.01, 1.0, 100.0)
PARTS = [f"s{i}" for i in range(21)]  # likelihood, 4 first and 16 second derivatives


@dataclass(frozen=True)
class Rhythm:
    """Fitted parameters, and the log-likelihood of all customers under them."""

    r: float
    k: float
    a: float
    b: float
    log_likelihood: float


def buying_history(clean: DataFrame, end: DataFrame) -> DataFrame:
    """Per customer the repeat purchase days, and the days from the first purchase to the last and to the end.

    ``end`` has one row with the column ``end``; lines after that day are left out.
    """
    lines = clean.join(F.broadcast(end.select("end")), F.col("invoice_day") <= F.col("end"))
    first = F.min("invoice_day")
    return lines.groupBy("customer_id").agg(
        (F.count_distinct("invoice_day") - 1).alias("repeats"),
        F.datediff(F.max("invoice_day"), first).alias("span"),
        F.datediff(F.max("end"), first).alias("age"),
    )


def _silence(x: np.ndarray, days: np.ndarray, r: float, k: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log(k^r / (k+days)^(r+x)) with its derivatives by log r, log k, log a and log b."""
    zero = np.zeros(len(x))
    past = r * np.log1p(days / k)
    mixed = r * days / (k + days)
    first = np.array([-past, (r * days - x * k) / (k + days), zero, zero])
    second = np.zeros((4, 4, len(x)))
    second[0, 0] = -past
    second[0, 1] = second[1, 0] = mixed
    second[1, 1] = -k * days * (r + x) / (k + days) ** 2
    return -past - x * np.log(k + days), first, second


def _times_parts(histories: pd.DataFrame, theta: np.ndarray) -> np.ndarray:
    """Sums over histories of the likelihood's part that depends on the days, and of its derivatives."""
    r, k, a, b = np.exp(theta)
    x, n = histories["repeats"].to_numpy(float), histories["n"].to_numpy(float)
    stayed, stayed1, stayed2 = _silence(x, histories["age"].to_numpy(float), r, k)
    left, left1, left2 = _silence(x, histories["span"].to_numpy(float), r, k)
    again = x > 0  # nobody leaves before the first repeat
    rest = np.where(again, b + x - 1, 1.0)
    left = np.where(again, left + theta[2] - np.log(rest), -np.inf)
    left1[2] += 1
    left1[3] -= b / rest
    left2[3, 3] -= b * (x - 1) / rest**2
    total = np.logaddexp(stayed, left)
    gone = np.exp(left - total)
    apart = left1 - stayed1
    first = stayed1 + gone * apart
    second = stayed2 + gone * (left2 - stayed2) + gone * (1 - gone) * apart[:, None] * apart[None, :]
    return np.concatenate([[total @ n], first @ n, (second @ n).ravel()])


def _count_parts(beyond: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """The likelihood's part that depends on repeat counts only; ``beyond[i]`` customers have more than i repeats."""
    r, _, a, b = np.exp(theta)
    i = np.arange(len(beyond))
    both = a + b + i
    value = np.log(r + i) - np.log1p(a / (b + i))
    first = np.array([r / (r + i), 0 * i, -a / both, b / (b + i) - b / both])
    second = np.zeros((4, 4, len(i)))
    second[0, 0] = r * i / (r + i) ** 2
    second[2, 2] = -a * (b + i) / both**2
    second[2, 3] = second[3, 2] = a * b / both**2
    second[3, 3] = b * i / (b + i) ** 2 - b * (a + i) / both**2
    return np.concatenate([[value @ beyond], first @ beyond, (second @ beyond).ravel()])


def _evaluate(histories: DataFrame, beyond: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Log-likelihood and derivatives at each of ``points``, in one pass over the histories."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([_times_parts(batch, p) for p in points], columns=PARTS)
            rows.insert(0, "point", range(len(points)))
            yield rows

    schema = "point INT, " + ", ".join(f"{c} DOUBLE" for c in PARTS)
    totals = histories.mapInPandas(sums, schema).groupBy("point").agg(*[F.sum(c).alias(c) for c in PARTS])
    found = totals.toPandas().sort_values("point")[PARTS].to_numpy()
    return found + np.array([_count_parts(beyond, p) for p in points])


def _steps(theta: np.ndarray, parts: np.ndarray) -> list[np.ndarray]:
    """Next points to try: Newton steps uphill, from undamped to short ones along the slope."""
    slope, curve = parts[1:5], parts[5:].reshape(4, 4)
    held = (np.abs(theta) >= BOUND - 1e-9) & (theta * slope > 0)
    slope = np.where(held, 0.0, slope)
    bend, axes = np.linalg.eigh(np.where(held[:, None] | held[None, :], 0.0, curve))
    scale = max(np.abs(bend).max(), 1e-12)
    points = []
    for damping in DAMPING:
        step = axes @ (axes.T @ slope / (np.maximum(np.abs(bend), 1e-12 * scale) + damping * scale))
        room = np.where(step > 0, BOUND - theta, BOUND + theta)
        room = np.where(room > 1e-9, np.minimum(room, LONGEST_STEP), np.inf)
        # shortened as a whole: ridges towards infinity are left if one parameter stops alone
        step *= min(1.0, (room / np.maximum(np.abs(step), 1e-300)).min())
        points.append(np.clip(theta + step, -BOUND, BOUND))
    return points


def fit_rhythm(history: DataFrame, tolerance: float = 1e-7, max_passes: int = 200) -> Rhythm | None:
    """The parameters under which the histories of all customers are likeliest; None without customers.

    Equal histories are counted first. Each pass over them tries several next
    points for each of the best few starts, and the search ends when no start
    gains more than ``tolerance``. Only sums, and the number of customers per
    repeat count (at most one row per day of history), reach the driver.
    """
    histories = materialise(history.groupBy("repeats", "span", "age").agg(F.count("*").alias("n")))
    counts = histories.groupBy("repeats").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    per_count = np.bincount(counts["repeats"], weights=counts["n"])
    beyond = per_count[::-1].cumsum()[::-1][1:]
    grid = np.array(list(product((-1.5, 0.5), (1.0, 3.0, 5.0), (-2.0, 0.5), (-0.5, 2.0))))
    parts = _evaluate(histories, beyond, grid)
    best = np.argsort(-parts[:, 0])[:STARTS]
    at, parts = grid[best], parts[best]
    for _ in range(max_passes):
        tried = np.array([p for theta, part in zip(at, parts) for p in _steps(theta, part)])
        found = _evaluate(histories, beyond, tried).reshape(len(at), len(DAMPING), -1)
        pick = found[:, :, 0].argmax(axis=1)
        rows = np.arange(len(at))
        gain = found[rows, pick, 0] - parts[:, 0]
        better = gain > 0
        at = np.where(better[:, None], tried.reshape(len(at), len(DAMPING), 4)[rows, pick], at)
        parts = np.where(better[:, None], found[rows, pick], parts)
        if gain.max() <= tolerance:
            break
    else:
        raise RuntimeError(f"no maximum of the likelihood within {max_passes} passes")
    top = parts[:, 0].argmax()
    return Rhythm(*np.exp(at[top]).tolist(), log_likelihood=float(parts[top, 0]))


def rhythm_scores(history: DataFrame, rhythm: Rhythm, days: int) -> DataFrame:
    """Adds ``p_alive``, the chance to be still a customer, and ``p_churn``, that of no purchase in the next ``days``."""
    r, k, a, b = (F.lit(v) for v in (rhythm.r, rhythm.k, rhythm.a, rhythm.b))
    x = F.col("repeats")
    longer = r * (F.log1p(F.col("age") / k) - F.log1p(F.col("span") / k)) + x * F.log((k + F.col("age")) / (k + F.col("span")))
    left = F.when(x > 0, a / (b + x - 1) * F.exp(longer)).otherwise(0.0)
    none_due = F.exp(-(r + x) * F.log1p(F.lit(days) / (k + F.col("age"))))
    alive = 1 / (1 + left)
    return history.select("*", alive.alias("p_alive"), (1 - alive * (1 - none_due)).alias("p_churn"))
