"""Cleaning of raw invoice lines into kept sale lines.

Steps, in order, after normalising the keys (invoice stripped; stock code
stripped and upper-cased):

1. drop lines without a customer;
2. drop returns and cancellations (quantity <= 0 or an invoice starting 'C');
3. drop lines with a non-positive price;
4. drop service codes (postage, fees, vouchers ... listed in a code table);
5. drop exact duplicates over the eight raw columns, keeping one copy;
6. drop sales undone by a cancellation, matched one to one, latest first.

Cancellation matching (step 6). Cancels are the raw lines with a customer and
an invoice starting 'C', de-duplicated, with their quantity negated. Per key
(customer, stock code, quantity) the events are ordered by time, sales before
cancels at equal time, then invoice, price, description and country. Each
cancel removes the latest still-open sale of its key, or nothing when none is
open. This is a stack per key, computed with two windows and no Python:
with S the running sum of +1 (sale) / -1 (cancel), the sale that lifts S to
level L is removed by the next event that lowers S from L to L-1; the crossings
of the edge between L-1 and L alternate up/down, so that cancel is simply the
next event of the same (key, L) group.

All of it runs after one hash shuffle that brings the lines of a customer
together: de-duplication over the eight columns and both windows are clustered
by a superset of what it deals by, so Spark reuses the partitioning. The lines
of a very large customer are dealt by the whole key. Parts grow in number with
the lines, not in size, so their sorts stay in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip, strip_upper
from tillroll.sources.tables import LINE_COLUMNS

MATCH_KEY = ("customer_id", "stock_code", "match_qty")
# Order of events inside a key; sales (kind 0) come before cancels (kind 1).
EVENT_ORDER = ("invoice_date", "kind", "invoice", "price", "description", "country")
LINES_PER_PART = 300_000
LARGE_CUSTOMER = 50_000  # lines from which a customer is dealt to several parts

CLEAN_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "invoice_date",
    "invoice_day", "price", "total_price", "customer_id", "country",
]


def mark_service_codes(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``is_service``: whether the line's stock code is a service (non-product) code; null without a code.

    ``codes`` has the columns code and match_kind: 'exact' codes are joined by
    equality, 'pattern' codes are regular expressions for the whole stock code.
    The table may have any size; Spark broadcasts it while it is small.
    """
    exact = codes.where("match_kind = 'exact'").select(F.col("code").alias("_service")).distinct()
    # one expression for all patterns, so it is compiled once; (?!) matches nothing
    pattern = F.coalesce(F.concat(F.lit("^(?:"), F.string_agg(F.concat(F.lit("(?:"), "code", F.lit(")")), "|"), F.lit(")$")), F.lit("(?!)"))
    pattern = codes.where("match_kind = 'pattern'").agg(pattern).first()[0]
    found = F.col("_service").isNotNull() | F.col("stock_code").rlike(pattern)
    return lines.join(exact, F.col("stock_code") == F.col("_service"), "left").select(*[lines[c] for c in lines.columns], found.alias("is_service"))


def normalise_keys(raw: DataFrame) -> DataFrame:
    """Strip the invoice; strip and upper-case the stock code. Texts stay as they are."""
    return raw.withColumns(
        {"invoice": strip("invoice"), "stock_code": strip_upper("stock_code")}
    )


def _rule_columns() -> dict[str, Column]:
    """Per-row rule results on normalised lines with ``is_service``.

    ``flag_*`` are the independent violation flags of the audit (zero quantity
    is not a return there); ``first_step`` is the first cleaning step (1-4)
    that drops the row, null if the row survives steps 1-4.
    """
    is_cancel_invoice = F.col("invoice").startswith("C")
    service = F.col("is_service")
    passes_sale = F.coalesce((F.col("quantity") > 0) & ~is_cancel_invoice, F.lit(False))
    passes_price = F.coalesce(F.col("price") > 0, F.lit(False))
    return {
        "flag_null_customer": F.col("customer_id").isNull(),
        "flag_return": F.coalesce((F.col("quantity") < 0) | is_cancel_invoice, F.lit(False)),
        "flag_price": F.coalesce(F.col("price") <= 0, F.lit(False)),
        "flag_service": F.coalesce(service, F.lit(False)),
        "first_step": F.when(F.col("customer_id").isNull(), 1)
        .when(~passes_sale, 2)
        .when(~passes_price, 3)
        .when(F.coalesce(service, F.lit(True)), 4),
        "is_cancel": F.col("customer_id").isNotNull() & F.coalesce(is_cancel_invoice, F.lit(False)),
    }


def violation_counts(raw: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Raw lines violating each rule on its own, before any filtering (one row)."""
    rules = _rule_columns()
    return mark_service_codes(normalise_keys(raw), service_codes).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(rules["flag_null_customer"]).alias("null_customer"),
        F.count_if(rules["flag_return"]).alias("returns"),
        F.count_if(rules["flag_price"]).alias("bad_price"),
        F.count_if(rules["flag_service"]).alias("service_code"),
    )


def match_events(raw: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Sale candidates (``kind`` 0, lines surviving steps 1-4) and cancels (``kind`` 1), with ``match_qty``.

    Keys are normalised, and further columns of ``raw`` are kept. The two kinds
    are disjoint because only cancels have an invoice starting 'C'.
    """
    rules = _rule_columns()
    norm = mark_service_codes(normalise_keys(raw), service_codes).select(
        *raw.columns, rules["first_step"].alias("first_step"), rules["is_cancel"].alias("is_cancel")
    )
    return norm.where(F.col("first_step").isNull() | F.col("is_cancel")).select(
        *raw.columns,
        F.when(F.col("is_cancel"), 1).otherwise(0).alias("kind"),
        F.when(F.col("is_cancel"), -F.col("quantity")).otherwise(F.col("quantity")).alias("match_qty"),
    )


def pair_events(events: DataFrame, key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Adds ``matched`` to distinct events: whether a sale is removed by a cancel, or a cancel removes a sale.

    ``cancel_invoice`` and ``cancel_date`` name the cancel that removed a sale.
    """
    order = [F.col(c).asc_nulls_first() for c in EVENT_ORDER]
    running = Window.partitionBy(*key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step = F.when(F.col("kind") == 0, F.lit(1)).otherwise(F.lit(-1))
    leveled = events.withColumn("_s", F.sum(step).over(running)).withColumn(
        "_level", F.when(F.col("kind") == 0, F.col("_s")).otherwise(F.col("_s") + 1)
    )
    crossing = Window.partitionBy(*key, "_level").orderBy(*order)
    paired = leveled.select(
        *events.columns,
        F.lag("kind").over(crossing).alias("_last_kind"),
        F.lead("kind").over(crossing).alias("_next_kind"),
        F.lead("invoice").over(crossing).alias("_next_invoice"),
        F.lead("invoice_date").over(crossing).alias("_next_date"),
    )
    removed = F.coalesce((F.col("kind") == 0) & (F.col("_next_kind") == 1), F.lit(False))
    removes = F.coalesce((F.col("kind") == 1) & (F.col("_last_kind") == 0), F.lit(False))
    return paired.select(
        *events.columns,
        (removed | removes).alias("matched"),
        F.when(removed, F.col("_next_invoice")).alias("cancel_invoice"),
        F.when(removed, F.col("_next_date")).alias("cancel_date"),
    )


def dealt(events: DataFrame, lines: int, *by: str) -> DataFrame:
    """``events``, about as many as ``lines``, dealt by the columns ``by`` to parts that grow in number with them."""
    parts = math.ceil(lines / LINES_PER_PART)
    # a given number also keeps Spark from joining parts by their compressed size
    number = [max(parts, events.sparkSession.sparkContext.defaultParallelism)] if parts > 1 else []
    return events.repartition(*number, *by)


def dealt_by_customer(events: DataFrame, large: Sequence[int], lines: int) -> DataFrame:
    """``events`` dealt so that those of a match key lie in one part of about ``LINES_PER_PART``; adds the column ``deal``.

    A customer's events stay together, so later counts per invoice shrink where
    they lie. Only the customers in ``large`` are split.
    """
    deal = F.when(F.col("customer_id").isin(list(large)), F.hash("stock_code", "match_qty")).otherwise(F.lit(0))
    return dealt(events.withColumn("deal", deal), lines, "customer_id", "deal")


def matched_events(raw: DataFrame, service_codes: DataFrame) -> DataFrame:
    """All sale candidates and cancels once each, with their match (see ``pair_events``)."""
    lines = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("n"))
    large = F.collect_list(F.when(F.col("n") > LARGE_CUSTOMER, F.col("customer_id")))
    total, large = lines.agg(F.sum("n"), large).first()
    tagged = match_events(raw.select(*LINE_COLUMNS), service_codes)
    return pair_events(dealt_by_customer(tagged, large, total or 0).dropDuplicates(), [*MATCH_KEY, "deal"]).drop("deal")


def match_cancellations(raw: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Sale lines surviving steps 1-5, each with its matched cancel if any.

    Columns: the eight raw columns (keys normalised), ``cancelled`` and the
    ``cancel_invoice`` / ``cancel_date`` of the cancel that removed the sale.
    """
    return matched_events(raw, service_codes).where(F.col("kind") == 0).select(
        *LINE_COLUMNS, F.col("matched").alias("cancelled"), "cancel_invoice", "cancel_date"
    )


def finalise(sales: DataFrame, *more: Column) -> DataFrame:
    """Derived columns and final column order of the clean table, followed by the columns ``more``."""
    return sales.select(
        "invoice",
        "stock_code",
        strip("description").alias("description"),
        "quantity",
        "invoice_date",
        F.to_date("invoice_date").alias("invoice_day"),
        "price",
        F.round(F.col("quantity") * F.col("price"), 2).alias("total_price"),
        "customer_id",
        strip("country").alias("country"),
        *more,
    )


def clean_from_matched(matched: DataFrame) -> DataFrame:
    return finalise(matched.where(~F.col("cancelled")))


def clean_lines(raw: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Kept sale lines with derived columns (the clean table, lazily)."""
    return clean_from_matched(match_cancellations(raw, service_codes))


def cancelled_sales(matched: DataFrame) -> DataFrame:
    """Sale lines removed by cancellation matching, with the cancel that removed each."""
    return matched.where("cancelled").select(
        "invoice", "stock_code", "quantity", "invoice_date", "customer_id", "cancel_invoice",
        F.col("cancel_date").alias("cancel_date"),
    )


STEP_LABELS = (
    "raw lines",
    "null customer",
    "returns and cancellations",
    "non-positive price",
    "service codes",
    "exact duplicates",
    "cancelled sales",
)


def cleaning_log(raw: DataFrame, matched: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Audit waterfall: per step the independent flag count, rows removed and remaining.

    Built from two one-row aggregates (raw rules, matched sales), unfolded into
    seven rows with ``stack``; nothing is collected.
    """
    rules = _rule_columns()
    fs = rules["first_step"]
    raw_agg = mark_service_codes(normalise_keys(raw), service_codes).agg(
        F.count(F.lit(1)).alias("n0"),
        *[F.count_if(fs == i).alias(f"r{i}") for i in range(1, 5)],
        F.count_if(rules["flag_null_customer"]).alias("f1"),
        F.count_if(rules["flag_return"]).alias("f2"),
        F.count_if(rules["flag_price"]).alias("f3"),
        F.count_if(rules["flag_service"]).alias("f4"),
    )
    sale_agg = matched.agg(
        F.count(F.lit(1)).alias("n5"), F.count_if("cancelled").alias("r6")
    )
    both = raw_agg.crossJoin(sale_agg).withColumn(
        "r5", F.col("n0") - F.col("r1") - F.col("r2") - F.col("r3") - F.col("r4") - F.col("n5")
    )
    L = STEP_LABELS
    stack = (
        "stack(7, "
        f"0, '{L[0]}', cast(null as bigint), 0L, "
        f"1, '{L[1]}', f1, r1, "
        f"2, '{L[2]}', f2, r2, "
        f"3, '{L[3]}', f3, r3, "
        f"4, '{L[4]}', f4, r4, "
        f"5, '{L[5]}', cast(null as bigint), r5, "
        f"6, '{L[6]}', cast(null as bigint), r6"
        ") as (step_no, step, rows_flagged_independent, rows_removed)"
    )
    steps = both.selectExpr("n0", stack)
    upto = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        F.col("step_no").cast("int"),
        "step",
        F.col("rows_flagged_independent").cast("bigint"),
        F.col("rows_removed").cast("bigint"),
        (F.col("n0") - F.sum("rows_removed").over(upto)).cast("bigint").alias("rows_remaining"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """One row per column of the raw table: type and null share, plus table-wide figures."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    aggs += [
        F.min("invoice_date").alias("min_time"),
        F.max("invoice_date").alias("max_time"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(strip("invoice").startswith("C")).alias("cancel_invoices"),
    ]
    one = raw.agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(c).alias("column_name"),
                    F.lit(raw.schema[c].dataType.simpleString()).alias("spark_type"),
                    F.col(f"_null_{i}").alias("nulls"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("c")
    return one.select(per_col, "*").select(
        F.col("c.pos").alias("_pos"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.spark_type").alias("spark_type"),
        F.try_divide(F.col("c.nulls").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
        F.col("_rows").cast("bigint").alias("total_rows"),
        F.lit(len(cols)).cast("int").alias("total_columns"),
        "min_time",
        "max_time",
        F.col("negative_quantity").cast("bigint"),
        F.col("cancel_invoices").cast("bigint"),
    ).orderBy("_pos").drop("_pos")


def clean_table_check(clean: DataFrame) -> DataFrame:
    """Counts of kept rows breaking a kept-line rule; all must be zero."""
    return clean.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("bad_quantity"),
        F.count_if(~F.coalesce(F.col("price") > 0, F.lit(False))).alias("bad_price"),
        F.count_if(F.col("invoice").startswith("C")).alias("cancel_invoice"),
        F.count_if(~F.coalesce(F.col("total_price") > 0, F.lit(False))).alias("bad_total"),
    )


class CleanTableError(AssertionError):
    """Raised when the clean table breaks a kept-line rule."""


def assert_clean(check: DataFrame) -> None:
    row = check.first()
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        raise CleanTableError(f"clean table breaks kept-line rules: {bad}")
