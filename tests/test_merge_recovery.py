"""Merges that stop half-way: the next run must lose and repeat nothing."""

import os

import pytest

from shoppulse.operators import tables


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, day string")


def _merge(spark, root, rows, **more):
    return tables.merge_into_partitions(_rows(spark, rows), f"{root}/t", "day", ["k"], ["v"], "last",
                                        moved_keys=True, **more)


def _table(spark, root):
    return {tuple(r) for r in spark.read.schema("k string, v int, day string").parquet(f"{root}/t").collect()}


def test_staging_of_a_stopped_swap_never_hides_a_later_batch(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    _merge(spark, root, [("a", 1, "d1"), ("c", 1, "d2")])
    with monkeypatch.context() as m:
        m.setattr(tables, "_install", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            _merge(spark, root, [("a", 20, "d1")])
    _merge(spark, root, [("a", 30, "d1"), ("b", 1, "d1")])
    assert _table(spark, root) == {("a", 30, "d1"), ("b", 1, "d1"), ("c", 1, "d2")}
    _merge(spark, root, [("a", 40, "d2")])
    assert _table(spark, root) == {("a", 40, "d2"), ("b", 1, "d1"), ("c", 1, "d2")}


def test_rows_of_a_cleared_partition_come_back_with_any_later_merge(spark, tmp_path, monkeypatch):
    """The swap stops after the old partition is gone; another batch goes on."""
    root = str(tmp_path)
    _merge(spark, root, [("a", 1, "d1"), ("b", 1, "d1"), ("c", 1, "d1")])

    def clear_and_stop(spark, staging, table, part_col, schema):
        tables._Fs(spark, table).delete(f"{table}/day=d1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables, "_install", clear_and_stop)
        with pytest.raises(RuntimeError):
            _merge(spark, root, [("a", 2, "d1")])
    _merge(spark, root, [("z", 1, "d2")])
    assert _table(spark, root) == {("a", 2, "d1"), ("b", 1, "d1"), ("c", 1, "d1"), ("z", 1, "d2")}


def test_a_repeated_batch_still_names_the_partition_a_key_left(spark, tmp_path):
    root = str(tmp_path)
    journal = lambda run: os.path.join(root, "touched", "1", run)
    _merge(spark, root, [("a", 1, "d1"), ("c", 1, "d1")])
    assert _merge(spark, root, [("a", 2, "d2")], journal_path=journal("x")) == ["d1", "d2"]
    assert _merge(spark, root, [("a", 2, "d2")], journal_path=journal("y")) == ["d1", "d2"]


def test_new_keys_after_a_stopped_append(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    add = lambda rows: tables.append_new_keys(_rows(spark, rows), f"{root}/t", "day", ["k", "day"])
    add([("a", 1, "d1")])
    with monkeypatch.context() as m:
        m.setattr(tables._Fs, "move", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            add([("b", 1, "d1")])
    add([("c", 1, "d1"), ("a", 1, "d1")])
    add([("b", 1, "d1")])
    got = spark.read.schema("k string, day string").parquet(f"{root}/t").collect()
    assert sorted(r["k"] for r in got) == ["a", "b", "c"]


def test_a_merge_reads_only_the_index_buckets_of_its_keys(spark, tmp_path):
    root = str(tmp_path)
    _merge(spark, root, [(f"k{i}", 1, f"d{i % 3}") for i in range(500)])
    assert set(_merge(spark, root, [("k4", 2, "d9")])) == {"d1", "d9"}
    assert set(_merge(spark, root, [("k4", 3, "d2")])) == {"d1", "d2", "d9"}  # where it was before counts too
    assert ("k4", 3, "d2") in _table(spark, root) and len(_table(spark, root)) == 500
    plan = tables._index_rows(_rows(spark, [("k4", 1, "d1")]), f"{root}/t_index", ["k"], "day")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan
