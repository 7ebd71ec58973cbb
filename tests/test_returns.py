"""Partial returns equal a plain walk that takes units off a stack of sales."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tillroll.operators.returns import LINE, returned_units

NULLS_FIRST = lambda v: (v is not None, v if v is not None else "")
RETURN = "customer_id long, stock_code string, invoice_date timestamp_ntz, units long"


def plain_walk(sales: list[tuple], returns: list[tuple]) -> Counter:
    """Sales as in LINE, returns as (customer, product, time, units)."""
    events = defaultdict(list)
    for s in sales:
        r = dict(zip(LINE, s))
        order = [NULLS_FIRST(r[c]) for c in ("invoice", "quantity", "price", "description", "country")]
        events[r["customer_id"], r["stock_code"]].append((r["invoice_date"], 0, order, s, r["quantity"]))
    for customer, code, time, units in returns:
        events[customer, code].append((time, 1, [], None, units))
    out = Counter()
    for key in events:
        stack = []
        for _, kind, _, sale, units in sorted(events[key], key=lambda e: e[:3]):
            if kind == 0:
                stack.append([sale, units, 0])
                continue
            for held in reversed(stack):
                given = min(units, held[1] - held[2])
                held[2] += given
                units -= given
        out.update((*sale, given) for sale, _, given in stack)
    return out


def test_equals_plain_walk(spark):
    rnd = random.Random(8)
    day = lambda: datetime(2023, 1, 1) + timedelta(hours=12 * rnd.randrange(300))
    sales = [(f"i{rnd.randrange(9)}", rnd.choice("ab"), rnd.choice([None, "x", "y"]), rnd.randrange(1, 9), day(), rnd.choice([1.0, 2.5]), rnd.randrange(9), "c") for _ in range(900)]
    sales += sales[:5]
    returns = [(rnd.randrange(8), rnd.choice("abc"), day(), rnd.choice([1, 2, 30])) for _ in range(260)]
    line = "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, customer_id long, country string"
    frames = spark.createDataFrame(sales, line), spark.createDataFrame(returns, RETURN)
    assert Counter(map(tuple, returned_units(*frames).collect())) == plain_walk(sales, returns)
    assert returned_units(frames[0], frames[1].limit(0)).where("returned_quantity <> 0").isEmpty()
