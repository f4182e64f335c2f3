"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from shoppulse.plans import devices, events, orders


def test_dau_estimates_within_five_percent(spark, small):
    exact = {r["log_date"]: r["dau"] for r in devices.dau_daily_series(spark, small).collect()}
    approx = {r["log_date"]: r["dau_estimate"] for r in devices.dau_approx(spark, small).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
    again = {r["log_date"]: r["dau_estimate"] for r in devices.dau_approx(spark, small).collect()}
    assert again == approx


def test_quantiles_are_amounts_of_the_right_rank(spark, small):
    amounts = {}
    for r in orders.parse_orders(spark, small).where(F.col("total_amount").isNotNull()).collect():
        amounts.setdefault(r["create_date"], []).append(float(r["total_amount"]))
    got = orders.order_amount_quantiles_approx(spark, small).collect()
    assert {r["create_date"] for r in got} == set(amounts)
    for r in got:
        vals = sorted(amounts[r["create_date"]])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_items_within_bounds(spark, small):
    views = {}
    for r in events.item_popularity(spark, small).where("views > 0").collect():
        views.setdefault(r["log_date"], {})[r["itemid"]] = r["views"]
    listed = {}
    for r in events.top_items_approx(spark, small).collect():
        listed.setdefault(r["log_date"], {})[r["itemid"]] = r["views_estimate"]
    assert set(listed) == set(views)
    for day, counts in views.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        assert len(listed[day]) == min(10, len(counts))
        for item, est in listed[day].items():
            assert abs(est - counts[item]) <= 0.01 * total
            assert counts[item] >= c10 - 0.02 * total
        for item, n in counts.items():
            if n > c10 + 0.02 * total:
                assert item in listed[day]
