import re

import pytest

from shoppulse.llm import mixing


def _slow_targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, goal = set(), total * sum(sizes.values())
    while True:
        left = goal - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 500, None: 70}, {"a": 5}, {"é": 9, "z": 100, "Z": 40, "": 3, "y": 0},
    dict.fromkeys("abcdef", 100), {"a": 300, "b": 100, "c": 200}, {c: 30 * (i % 3 + 1) for i, c in enumerate("abcdefghijk")}])
def test_targets_share_the_excess(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(_slow_targets(sizes))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 4}" if i % 5 else None, "x") for i in range(6000)]
    rows += [(None, None, None, None), (1, "w\x0bv", "s1", "x"), (9000, "v w " * 500, "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.with_copies(docs).collect()
    assert len(out) == len(rows)
    taken = {}
    for r in out:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for r in out:
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.08)
    again = mixing.with_copies(docs.repartition(7)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.count() == sum(r["copies"] for r in out)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_columns_keep_their_values_whatever_their_names(spark):
    names = ["plan", "size", "target", "copies", "taken", "row", "draw", "Source_Size"]
    docs = spark.createDataFrame([(i, "a b", "s", *names) for i in range(20)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert {tuple(r)[3:-1] for r in mixed.collect()} == {tuple(names)}
