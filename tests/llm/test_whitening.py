import math

import numpy as np
import pytest

from shoppulse.llm import queries, whitening


def _whole(vector):
    """The vector in steps of 1/64, or None if it can't be used."""
    if vector is None or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(64 * float(c)) + 1_000_000 for c in vector]


def _check(vectors, rows, components):
    """Compare ``rows`` (key, component, n, deviation, whitened, explained, error) with numpy."""
    x = {k: w for k, v in vectors if (w := _whole(v))}
    n, size = len(x), len(next(iter(x.values())))
    sums = [sum(w[i] for w in x.values()) for i in range(size)]
    centred = np.array([[(n * c - s) / n for c, s in zip(w, sums)] for w in x.values()])
    covariance = centred.T @ centred / n
    spread, directions = np.linalg.eigh(covariance)
    want = (centred @ directions[:, ::-1] / np.sqrt(spread[::-1]))[:, :components]
    assert len(rows) == n * components
    got = np.zeros((n, components))
    place = {k: i for i, k in enumerate(x)}
    for key, component, count, deviation, whitened, explained, error in rows:
        got[place[key], component - 1] = whitened
        assert count == n and error < 1e-9
        assert deviation == sum((n * c - s) ** 2 for c, s in zip(x[key], sums))
        assert explained == pytest.approx(spread[::-1][component - 1] / np.trace(covariance), rel=1e-9)
    signs = np.sign((got * want).sum(0))
    assert np.abs(got * signs - want).max() < 1e-7


def test_components_equal_those_of_one_machine(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(5000, 6)) @ draw.normal(size=(6, 6)) + 40).tolist()
    vectors += [vectors[0]] * 300 + [None, [1.0, None, 2.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, []]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, n string")
    out = whitening.whiten(df.repartition(5), components=4).collect()
    flat = [(r["vec_id"], i + 1, r["n"], r["deviation"], w, e, r["identity_error"])
            for r in out for i, (w, e) in enumerate(zip(r["whitened"], r["explained"]))]
    _check([(k, v) for k, v in rows if v], flat, 4)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0])], schema)
    assert whitening.whiten(same).count() == 0  # no variance, no components
    line = spark.createDataFrame([(None, [1.0, 2.0]), (1, [3.0, 2.0]), (1, [3.0, 2.0]), (2, [9.0])], schema)
    out = whitening.whiten(line).collect()
    assert len(out) == 3 and {len(r["whitened"]) for r in out} == {1} and {r["n"] for r in out} == {3}
    far = spark.createDataFrame([(1, [1e18, 0.0]), (2, [0.0, 1.0]), (3, [-1e18, 5.0])], schema)
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(far).collect()}
    assert found[1] is None and found[3] is None  # beyond 64 bits


def test_embedding_components(spark, odd):
    vectors = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    rows = queries.embedding_components(spark, odd).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error").collect()
    _check(vectors, [tuple(r) for r in rows], 32)
