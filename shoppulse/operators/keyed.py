"""One row per key, chosen by an ordering.

Both helpers aggregate ``min``/``max`` of a struct whose leading fields are
the ordering columns. Spark orders structs field by field, nulls first, with
strings in binary order, and the aggregate is combined map-side before the
shuffle, so a key holding a large share of the rows (a hot device or user)
reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    out = df.groupBy(*keys).agg(agg(packed).alias("__pick"))
    return out.select(*[F.col(c) if c in keys else F.col(f"__pick.{c}").alias(c)
                        for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` tuple for each key."""
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the largest ``order`` tuple for each key."""
    return _pick(df, keys, order, F.max)
