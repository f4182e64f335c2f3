"""Every message once, with copies and late originals in any order, and small state."""

import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shoppulse.streaming.common import AVAILABLE_NOW, await_all, with_trigger
from shoppulse.streaming.deliveries import add_to_ranges, first_deliveries


@given(st.lists(st.lists(st.integers(-30, 30), unique=True)))
def test_ranges_hold_what_was_added(batches):
    seen, (starts, ends) = set(), (np.zeros(0, np.int64),) * 2
    for batch in batches:
        new = [n for n in batch if n not in seen]
        seen |= set(new)
        starts, ends = add_to_ranges(starts, ends, np.array(new, np.int64))
        assert [n for a, b in zip(starts, ends, strict=True) for n in range(a, b + 1)] == sorted(seen)
        assert (starts[1:] > ends[:-1] + 1).all()


def test_stream_passes_each_number_once_across_a_restart(spark, tmp_path):
    numbers = [*range(500), -3, None]
    rng = random.Random(5)
    rng.shuffle(numbers)
    arrivals = numbers + rng.choices(numbers, k=300) + [None]
    rng.shuffle(arrivals)
    got, sizes = [], []
    for part in (arrivals[:400], arrivals[400:]):
        for i in range(0, len(part), 200):
            spark.createDataFrame([(n, f"row {n}") for n in part[i:i + 200]], "n long, text string").coalesce(1).write.mode(
                "append").parquet(str(tmp_path / "in"))
        rows = spark.readStream.schema("n long, text string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        query = with_trigger(first_deliveries(rows, "n", 100).writeStream.format("parquet").option(
            "path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint")), AVAILABLE_NOW).start()
        await_all(query)
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        got.append(spark.read.parquet(os.path.join(str(tmp_path), "out")).collect())
    assert sorted(map(str, (r["n"] for r in got[-1]))) == sorted(map(str, numbers))
    assert all(r["text"] == f"row {r['n']}" for r in got[-1])
    assert sizes[-1] == 7  # five whole blocks, one number before them and the missing one
