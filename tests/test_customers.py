"""Returning customers, baskets and stored summaries, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators.customers import bought_together, repeat_purchase_curve
from tallyhouse.plans import sales_jobs
from tallyhouse.plans.message_jobs import silver_batch_rows


@pytest.fixture(scope="module")
def rows(spark, sf001):
    columns = ["OrderID", "OrderDate", "CustomerID", "ProductID", "Category", "TotalAmount", "Year", "Quarter", "Month"]
    return silver_batch_rows(spark, sf001).select(*columns).collect()


def test_chance_of_a_further_order(spark, sf001, rows):
    days = defaultdict(set)
    for r in rows:
        if r.CustomerID is not None and r.OrderDate is not None:
            days[r.CustomerID].add(r.OrderDate)
    latest, spells = max(max(d) for d in days.values()), Counter()
    for own in map(sorted, days.values()):
        spells.update((((b or latest) - a).days, b is not None) for a, b in zip(own, [*own[1:], None], strict=True))
    want, away = [], 1.0
    for length in sorted({n for n, back in spells if back}):
        at_risk = sum(c for (n, _), c in spells.items() if n >= length)
        away *= 1 - spells[length, True] / at_risk
        want.append((length, at_risk, spells[length, True], pytest.approx(1 - away)))
    assert [tuple(r) for r in sorted(sales_jobs.repeat_purchase_curve(spark, sf001).collect())] == want


def test_customers_who_never_return(spark):
    once = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 5)), (None, None)], "CustomerID string, OrderDate date")
    assert repeat_purchase_curve(once).collect() == repeat_purchase_curve(once.limit(0)).collect() == []


def test_products_of_one_order(spark):
    baskets = ["abc", "abc", "abd", "ab", "c", "cc", "e", "é", "éa", "éa", "", "xyzw", "xyzw"]
    lines = [(str(k), item) for k, basket in enumerate(baskets) for item in basket] + [(None, "a"), ("0", None)]
    got = bought_together(spark.createDataFrame(lines, "OrderID string, ProductID string")).collect()
    orders = [set(b) for b in baskets if b]
    holding = lambda items: sum(set(items) <= order for order in orders)
    want = {}
    for size in (2, 3, 4):
        for items in itertools.combinations(sorted(set("".join(baskets))), size):
            if (n := holding(items)) >= 2:
                for item in items:
                    others = tuple(x for x in items if x != item)
                    confidence = n / holding(others)
                    want[others, item] = (n, n / len(orders), confidence, confidence / (holding(item) / len(orders)))
    assert len(got) == len(want)
    assert {(tuple(r.bought), r.also_bought): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}


def test_no_orders(spark):
    assert bought_together(spark.createDataFrame([], "OrderID string, ProductID string")).collect() == []


def test_customers_count_once_in_each_period(spark, sf001, rows):
    want = defaultdict(set)
    for r in rows:
        if r.OrderDate is not None:
            for key in (("day", r.OrderDate, None), ("month", r.OrderDate.replace(day=1), None), ("category", None, r.Category), ("total", None, None)):
                want[key] |= {r.CustomerID} - {None}
    got = {tuple(r)[:3]: r.customers for r in sales_jobs.true_customers_by_period(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - len(own)) <= max(1, 0.05 * len(own)) for key, own in want.items())


def test_quantiles_are_within_a_point_of_rank(spark, sf001, rows):
    groups = defaultdict(list)
    for r in rows:
        if not math.isnan(r.TotalAmount):
            for key in (("year", r.Year, None, None), ("quarter", r.Year, r.Quarter, None), ("month", r.Year, r.Quarter, r.Month)):
                groups[key].append(r.TotalAmount)
    got = {tuple(r)[:4]: r for r in sales_jobs.order_value_quantiles(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, own in groups.items():
        assert got[key].rows == len(own)
        for value, share in ((got[key].median, 0.5), (got[key].p95, 0.95)):
            assert sum(x < value for x in own) <= (share + 0.01) * len(own) and sum(x <= value for x in own) >= (share - 0.01) * len(own)
