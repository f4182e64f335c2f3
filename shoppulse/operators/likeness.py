"""Which items go together, and the best of them for each user, as sparse matrix products."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators.tables import stored

#: Most (user, item) rows and most pairs of items that meet in one task; a user's rows stay together.
USER_ROWS, ITEM_PAIRS = 200_000, 1_000_000
#: Numbers that a task adds up at a time, for as many users as they make up.
_CELLS = 1_000_000
#: Scores are compared and returned with nine decimals.
_UNIT = 1e9


def item_likeness(owned: DataFrame) -> DataFrame:
    """``item, other, alike`` for all items of ``owned`` (distinct ``user, item``) that share a user.

    The number of users of both, divided by the square root of the product of either's
    users. Pairs are added up where they arise, so what is shuffled is bounded by the
    catalogue, not by how much one user owns.
    """
    users = owned.groupBy("item").agg(F.count("*").alias("users"))
    pairs = (owned.alias("a").join(owned.alias("b"), "user").where("a.item < b.item")
             .groupBy(F.col("a.item").alias("item"), F.col("b.item").alias("other")).agg(F.count("*").alias("both")))
    alike = pairs.join(users, "item").join(users.select(F.col("item").alias("other"), F.col("users").alias("others")), "other")
    alike = alike.select("item", "other", (F.col("both") / F.sqrt(F.col("users") * F.col("others"))).alias("alike"))
    return alike.unionByName(alike.select(F.col("other").alias("item"), F.col("item").alias("other"), "alike"))


def _best(owned: pd.DataFrame, alike: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best items of each user among the ``other`` items of ``alike``.

    Items are numbers from 0; ties go to the smaller one.
    """
    items, others = np.unique(alike["item"]), np.unique(alike["other"])
    alike = alike.sort_values(["item", "other"])
    column, value = np.searchsorted(others, alike["other"]), alike["alike"].to_numpy()
    first = np.append(np.searchsorted(alike["item"], items), len(alike))
    owned = owned.sort_values(["user", "item"], ignore_index=True)
    row = np.searchsorted(items, owned["item"])
    known = np.append(items, -1)[row] == owned["item"].to_numpy()
    size = np.where(known, np.append(np.diff(first), 0)[row], 0)
    names, user = np.unique(owned["user"], return_inverse=True)
    cells = np.cumsum(np.maximum(np.bincount(user, size), len(others)))
    found = []
    for chunk in np.split(np.arange(len(names)), np.flatnonzero(np.diff(cells // _CELLS)) + 1):
        low, high = np.searchsorted(user, [chunk[0], chunk[-1] + 1])
        mine, n = user[low:high] - chunk[0], size[low:high]
        place = np.repeat(first[row[low:high]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        total = np.bincount(np.repeat(mine, n) * len(others) + column[place], value[place], len(chunk) * len(others))
        score = np.floor(total.reshape(len(chunk), -1) * _UNIT + 0.5)
        own = np.searchsorted(others, owned["item"][low:high])
        has = np.append(others, -1)[own] == owned["item"][low:high].to_numpy()
        score[mine[has], own[has]] = 0
        top = np.argsort(-score, axis=1, kind="stable")[:, :most]
        score = np.take_along_axis(score, top, 1)
        who, at = np.nonzero(score)
        found.append((names[chunk[who]], others[top[who, at]], score[who, at] / _UNIT))
    users, items, scores = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({"user": pd.Series(users, dtype=object), "item": items, "score": scores})


def recommend(owned: DataFrame, most: int = 10, user_rows: int = USER_ROWS, item_pairs: int = ITEM_PAIRS) -> DataFrame:
    """``user, rank, item, score``: for each user the items not owned that are most like those owned.

    ``owned`` has distinct text columns ``user`` and ``item``. A score is the sum of the
    likeness to every owned item; ties go to the smaller item. Groups of users meet
    groups of items, so a task only returns its best, and neither all scores nor the whole
    likeness table are ever in one place. Tasks know items by numbers in the order of their
    names, which take a fraction of the memory.
    """
    owned = stored(owned.select("user", "item"), "owned")
    names = stored(owned.select(F.col("item").alias("name")).distinct().orderBy("name")
                   .select(F.monotonically_increasing_id().alias("item"), "name"), "items")
    owned = stored(owned.withColumnRenamed("item", "name").join(names, "name").select("user", "item"), "owned")
    alike = stored(item_likeness(owned), "likeness")
    groups, parts = ceil(owned.count() / user_rows), ceil(alike.count() / item_pairs)
    if not parts:
        return owned.limit(0).select("user", F.lit(0).alias("rank"), F.col("item").cast("string"), F.lit(0.0).alias("score"))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = owned.withColumn("group", F.pmod(F.hash("user"), F.lit(groups))).withColumn("part", each(parts))
    right = alike.withColumn("part", F.pmod(F.hash("other"), F.lit(parts))).withColumn("group", each(groups))

    def best(owned: pd.DataFrame, alike: pd.DataFrame) -> pd.DataFrame:
        if owned.empty or alike.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []}, dtype=object)
        return _best(owned, alike, most)

    found = left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInPandas(
        best, "user string, item long, score double")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.join(names, "item").select("user", "rank", F.col("name").alias("item"), "score")
