"""Average ranks and quintile scores without a single-task global window.

The quintile score of a value among n rows is ceil(5 * average_rank / n),
clipped to 1..5, where tied values share the mean of their 1-based ranks.
Ranking every row in one unpartitioned window would run in a single task, so
rows are first reduced to their distinct values per group, the distinct values
are split into range buckets (approximate quantiles only choose the cut
points, the ranks stay exact), each bucket is ranked in its own task, and the
bucket totals before it are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialise


def value_ranks(
    df: DataFrame, value: str, groups: Sequence[str] = (), buckets: int = 64
) -> DataFrame:
    """Distinct (groups, value) with ``avg_rank`` (ascending, ties averaged), its row count
    ``cnt`` and the group size ``n``."""
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        # the sketch's cut points depend on merge order; checkpointing them makes
        # every branch below bucket the values with the same bounds
        bounds = materialise(
            counts.groupBy(*groups).agg(F.percentile_approx(value, probs, 1000).alias("_bounds"))
        )
        if groups:
            counts = counts.join(bounds, on=groups, how="inner")
        else:
            counts = counts.crossJoin(F.broadcast(bounds))
        counts = counts.withColumn(
            "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
        ).drop("_bounds")
    else:
        counts = counts.withColumn("_bucket", F.lit(0))
    totals = counts.groupBy(*groups, "_bucket").agg(F.sum("_cnt").alias("_btotal"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_btotal").over(before), F.lit(0)).alias("_offset"),
        F.sum("_btotal").over(whole).alias("n"),
    )
    inside = (
        Window.partitionBy(*groups, "_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = counts.join(offsets, on=[*groups, "_bucket"], how="inner").select(
        *groups,
        value,
        (
            F.col("_offset").cast("double")
            + F.coalesce(F.sum("_cnt").over(inside), F.lit(0)).cast("double")
            + (F.col("_cnt").cast("double") + 1.0) / 2.0
        ).alias("avg_rank"),
        F.col("_cnt").alias("cnt"),
        "n",
    )
    return ranked


def quintile_score(avg_rank: Column, n: Column, descending: bool = False) -> Column:
    """ceil(5 * rank / n) clipped to 1..5; ``descending`` ranks the largest value first."""
    r = (n.cast("double") + 1.0 - avg_rank) if descending else avg_rank
    return F.least(F.lit(5), F.greatest(F.lit(1), F.ceil(r * 5.0 / n.cast("double")))).cast("int")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles (position q*(n-1) of the sorted values) per group.

    Built on the exact distributed ranks of ``value_ranks``: each distinct value
    covers a known range of sorted positions, so the two neighbours of each
    wanted position are found by a join with the small table of positions,
    without gathering the values of a group in one task. Columns: groups, ``q``,
    ``quantile``.
    """
    groups = list(groups)
    ranks = value_ranks(df.where(F.col(value).isNotNull()), value, groups).select(
        *groups,
        F.col(value).cast("double").alias("_v"),
        (F.col("avg_rank") - (F.col("cnt") + 1) / 2.0).alias("_lo"),
        "cnt",
        "n",
    )
    sizes = ranks.select(*groups, "n").distinct()
    qs = F.array(*[F.lit(float(p)) for p in probs])
    pos = sizes.select(*groups, F.explode(qs).alias("q"), "n").select(
        *groups, "q", (F.col("q") * (F.col("n") - 1)).alias("_pos")
    )
    pos = pos.select(*groups, "q", "_pos", F.floor("_pos").alias("_i"), F.ceil("_pos").alias("_j"))

    def at(idx: str, name: str) -> DataFrame:
        cond = [F.col(f"p.{g}") == F.col(f"r.{g}") for g in groups] + [
            F.col(f"p.{idx}") >= F.col("r._lo"),
            F.col(f"p.{idx}") < F.col("r._lo") + F.col("r.cnt"),
        ]
        joined = ranks.alias("r").join(F.broadcast(pos.alias("p")), cond, "inner")
        return joined.select(*[F.col(f"p.{g}").alias(g) for g in groups], F.col("p.q").alias("q"),
                             F.col("p._pos").alias("_pos"), F.col("p._i").alias("_i"), F.col("r._v").alias(name))

    lo = at("_i", "_vi")
    hi = at("_j", "_vj").select(*groups, "q", "_vj")
    out = lo.join(hi, [*groups, "q"])
    return out.select(
        *groups, "q", (F.col("_vi") + (F.col("_pos") - F.col("_i")) * (F.col("_vj") - F.col("_vi"))).alias("quantile")
    )
