"""Each message of a stream once, with state that stays small on a feed without gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Neighbouring numbers that are remembered together. A block that came whole is one range.
BLOCK = 10_000


def add_to_ranges(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges, given by their first and last numbers, with more numbers in them; neighbours are joined."""
    starts, ends = np.r_[starts, numbers], np.r_[ends, numbers]
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] - 1 > ends[:-1]][:len(starts)]
    return starts[new], ends[np.r_[new[1:], True][:len(starts)]]


def first_deliveries(rows: DataFrame, number: str, block: int = BLOCK) -> DataFrame:
    """The stream ``rows`` without those whose ``number`` came before, however long ago.

    ``number`` is a whole number that the sender counts up, such as a topic offset. Numbers
    seen are kept as ranges, so that a feed without gaps needs one entry for every ``block``
    numbers, and a late original still gets through. Pass rows that are of no further use
    too, and filter afterwards, or their numbers leave gaps. Rows without a number count
    as copies of each other.
    """
    columns = rows.columns

    def fresh(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [])))
        for batch in batches:
            batch = batch.drop_duplicates("delivery")
            numbers = batch["delivery"].to_numpy()
            at = np.searchsorted(starts, numbers, "right") - 1
            new = (at < 0) | (numbers > np.r_[ends, 0][at])
            starts, ends = add_to_ranges(starts, ends, numbers[new])
            yield batch.loc[new, columns]
        state.update((starts.tolist(), ends.tolist()))

    known = F.coalesce(F.col(number), F.lit(-2**63)).cast("long")
    return (rows.withColumns({"delivery": known, "delivery_block": F.floor(known / block)}).groupBy("delivery_block")
            .applyInPandasWithState(fresh, rows.schema, "starts array<long>, ends array<long>", "append",
                                    GroupStateTimeout.NoTimeout))
