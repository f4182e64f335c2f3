"""Recommendations against a brute-force version that scores every user and item."""

import random
import tracemalloc
from collections import defaultdict
from math import floor, sqrt

import numpy as np
import pandas as pd
import pytest

from shoppulse.operators import likeness
from shoppulse.operators.likeness import recommend
from shoppulse.plans import recommendations, sales


def _slow(pairs, most=10):
    users, items = defaultdict(set), defaultdict(set)
    for user, item in pairs:
        users[item].add(user)
        items[user].add(item)
    like = {(a, b): len(users[a] & users[b]) / sqrt(len(users[a]) * len(users[b])) for a in users for b in users}
    out = {}
    for user, mine in items.items():
        scores = {b: floor(sum(like[a, b] for a in sorted(mine)) * 1e9 + 0.5) / 1e9 for b in users if b not in mine}
        best = sorted((-s, b) for b, s in scores.items() if s > 0)[:most]
        out |= {(user, i + 1): (b, -s) for i, (s, b) in enumerate(best)}
    return out


def _compare(rows, want):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert got.keys() == want.keys()
    for key, (item, score) in want.items():
        assert got[key][0] == item and got[key][1] == pytest.approx(score, abs=1e-9), key


@pytest.mark.parametrize(("user_rows", "item_pairs"), [(10_000, 10_000), (40, 90)])
def test_groups_of_users_and_items(spark, user_rows, item_pairs):
    rng = random.Random(3)
    pairs = {(f"u{rng.randint(0, 40)}", f"{int(rng.paretovariate(0.6)) % 60}") for _ in range(300)}
    pairs |= {("all", str(i)) for i in range(50)} | {("alone", "only \U0001f600"), ("two", "￮"), ("two", "\U0001f600")}
    owned = spark.createDataFrame(sorted(pairs), "user string, item string")
    _compare(recommend(owned, 10, user_rows, item_pairs).collect(), _slow(pairs))


def test_memory_of_a_full_task():
    n = round(sqrt(likeness.ITEM_PAIRS))
    item, other = np.divmod(np.arange(n * n), n)
    alike = pd.DataFrame({"item": item, "other": other, "alike": (item + other) % 97 / 97})
    owned = pd.DataFrame({"user": [f"u{i // 10}" for i in range(20_000)], "item": np.arange(20_000) * 7 % n})
    tracemalloc.start()
    assert len(likeness._best(owned, alike, 10)) == 20_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_nothing_in_common(spark):
    assert recommend(spark.createDataFrame([("a", "x"), ("b", "y")], "user string, item string")).count() == 0
    assert recommend(spark.createDataFrame([], "user string, item string")).count() == 0


def test_shop_tables(spark, odd):
    pairs = {(r["user_id"], r["sku_id"]) for r in sales.sale_detail_build(spark, odd).collect()}
    _compare(recommendations.sku_recommendations(spark, odd).collect(), _slow({p for p in pairs if all(p)}))
