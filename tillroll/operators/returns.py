"""Returned units that undo no whole sale, taken from the customer's earlier sales of the product.

Per customer and product, sales pile up units and returns take them off the top:
the latest sale gives first. With H the height of the pile after each event, a
sale that lifts it from b to b + q keeps what lies below the lowest later H:
min(H later) - b, between 0 and q. Returns beyond the bottom find no sale, so H is
the running total minus its own lowest value so far, if that is negative.

One account may hold much of the history, so no window spans it: running values
are found within a month, and a table with one row per month carries them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.session import materialise

PILE = ["customer_id", "stock_code"]
PART = [*PILE, "month"]
ORDER = ["invoice_date", "kind", "invoice", "quantity", "price", "description", "country"]
LINE = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]


def open_returns(events: DataFrame) -> DataFrame:
    """Cancels of ``cleaning.matched_events`` that removed no sale, with a negative raw quantity."""
    return events.where("kind = 1 and not matched and quantity < 0").select(*PILE, "invoice_date", (-F.col("quantity")).alias("units"))


def returned_units(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Adds ``returned_quantity`` to each row of ``sales``: the units that ``returns`` take from it.

    Each return takes its units from sales of the same customer and product at
    or before its own time, the latest first; the rest of it is ignored. Sales
    without a later return pass through without a sort.
    """
    keys = returns.select(*PILE).distinct()
    untouched = sales.join(keys, PILE, "left_anti").withColumn("returned_quantity", F.lit(0).cast("long"))
    piled = sales.join(keys, PILE, "left_semi").select(*LINE, F.lit(0).alias("kind"), F.col("quantity").alias("units"))
    taken = returns.select(*PILE, "invoice_date", F.lit(1).alias("kind"), (-F.col("units")).alias("units"))
    events = piled.unionByName(taken, allowMissingColumns=True).withColumn("month", F.trunc("invoice_date", "MM"))

    inside = Window.partitionBy(*PART).orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(*PART).orderBy("turn").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # equal rows keep the turn they get here
    events = events.withColumns({"turn": F.row_number().over(inside), "total": F.sum("units").over(upto)})
    events = materialise(events.withColumn("low", F.min("total").over(upto)))

    months = Window.partitionBy(*PILE).orderBy("month")
    before, after = months.rowsBetween(Window.unboundedPreceding, -1), months.rowsBetween(1, Window.unboundedFollowing)
    starts = events.groupBy(*PART).agg(F.sum("units").alias("change"), F.min("total").alias("least"))
    starts = starts.withColumn("start", F.coalesce(F.sum("change").over(before), F.lit(0)))
    starts = starts.select(*PART, "start", F.least(F.lit(0), F.min(F.col("start") + F.col("least")).over(before)).alias("bottom"))
    height = F.col("start") + F.col("total") - F.least("bottom", F.col("start") + F.col("low"))
    heights = materialise(events.join(starts, PART).select(*LINE, "kind", "turn", "month", height.alias("height")))

    later = heights.groupBy(*PART).agg(F.min("height").alias("least")).select(*PART, F.min("least").over(after).alias("later"))
    lowest = heights.withColumn("lowest", F.min("height").over(onward)).where("kind = 0").join(later, PART)
    kept = F.greatest(F.lit(0), F.least("lowest", "later") - (F.col("height") - F.col("quantity")))
    return lowest.select(*LINE, (F.col("quantity") - kept).alias("returned_quantity")).unionByName(untouched.select(*LINE, "returned_quantity"))


def net_sales(events: DataFrame) -> DataFrame:
    """The clean lines of ``cleaning.matched_events`` with their returned and remaining units and the revenue that remains."""
    sales = cleaning.finalise(events.where("kind = 0 and not matched")).select(*LINE)
    left = F.col("quantity") - F.col("returned_quantity")
    return returned_units(sales, open_returns(events)).select(
        *LINE, "returned_quantity", left.alias("net_quantity"), (left * F.col("price")).alias("net_revenue"))
