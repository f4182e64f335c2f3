"""Streams equal their batch answer for any file split, order and restart."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
from shoppulse.plans import cdc, devices, logs, orders, sales
from shoppulse.streaming import cdc as scdc
from shoppulse.streaming import logs as slogs
from shoppulse.streaming import sales as ssales
from shoppulse.sources.schemas import DAU_SCHEMA, ORDER_TABLE_SCHEMA, SEEN_SCHEMA
from shoppulse.streaming.common import AVAILABLE_NOW, await_all


def split_into_files(spark, df, folder, parts, seed, shuffle=True):
    """Write ``df`` as ``parts`` files, one per micro-batch, in a shuffled
    order (or in table order), with some rows redelivered in a later file."""
    rows = df.collect()
    rng = random.Random(seed)
    if shuffle:
        rng.shuffle(rows)
    rows = rows + rng.sample(rows, max(1, len(rows) // 20))
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))
        # file sources order files by modification time
        for name in os.listdir(os.path.join(folder, f"part-{i:03d}")):
            p = os.path.join(folder, f"part-{i:03d}", name)
            os.utime(p, (1_000_000 + i, 1_000_000 + i))
    return folder


def stage(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        os.symlink(os.path.join(src, n), os.path.join(dst, n))


@pytest.fixture(scope="module")
def log_files(spark, small, tmp_path_factory):
    df = spark.read.parquet(os.path.join(small, "app_logs.parquet"))
    return split_into_files(spark, df, str(tmp_path_factory.mktemp("logs") / "in"), 6, 7)


@pytest.fixture(scope="module")
def binlog_files(spark, small, tmp_path_factory):
    # the change feed arrives in feed order; copies of entries come later
    df = spark.read.parquet(os.path.join(small, "binlog_entries.parquet"))
    return split_into_files(spark, df, str(tmp_path_factory.mktemp("binlog") / "in"), 5, 11,
                            shuffle=False)


def test_dau_stream_survives_restart(spark, small, log_files, tmp_path):
    out, ckpt, staged = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "in")
    parts = sorted(os.listdir(log_files))
    stage(log_files, staged, parts[:3])
    await_all(slogs.run_dau_stream(spark, os.path.join(staged, "*"), out, ckpt, AVAILABLE_NOW,
                                   max_files_per_trigger=1))
    stage(log_files, staged, parts[3:])
    await_all(slogs.run_dau_stream(spark, os.path.join(staged, "*"), out, ckpt, AVAILABLE_NOW,
                                   max_files_per_trigger=1))
    got = spark.read.schema(DAU_SCHEMA).parquet(os.path.join(out, "dau"))
    want = devices.dau_backfill(spark, small)
    assert oracle.rows_of_spark(got.select(*want.columns)) == oracle.rows_of_spark(want)
    seen = spark.read.schema(SEEN_SCHEMA).parquet(os.path.join(out, "seen")).select("log_date", "mid")
    assert oracle.rows_of_spark(seen) == oracle.rows_of_spark(
        devices.seen_device_table(spark, small))


def test_order_stream_equals_batch(spark, small, binlog_files, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(scdc.run_order_stream(spark, os.path.join(binlog_files, "*"), out, ckpt,
                                    AVAILABLE_NOW, max_files_per_trigger=1))
    got = spark.read.schema(ORDER_TABLE_SCHEMA).parquet(os.path.join(out, "orders"))
    want = orders.parse_orders(spark, small)
    assert oracle.rows_of_spark(got.select(*want.columns)) == oracle.rows_of_spark(want)
    tels = [r[0] for r in got.select("consignee_tel").collect() if r[0]]
    assert all(t.startswith("*******") for t in tels)


def test_gmv_hourly_stream_equals_batch(spark, small, binlog_files, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(scdc.run_stream_gmv_hourly(spark, os.path.join(binlog_files, "*"), out, ckpt,
                                         AVAILABLE_NOW, max_files_per_trigger=1))
    got = spark.read.schema(scdc.HOURLY_SCHEMA).parquet(os.path.join(out, "hourly"))
    want = scdc.hourly_from_orders(orders.parse_orders(spark, small))
    cols = ["create_date", "create_hour", "orders", "gmv"]
    assert oracle.rows_of_spark(got.select(*cols)) == oracle.rows_of_spark(want.select(*cols))


def test_order_relay_publishes_each_row_once(spark, small, binlog_files, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(scdc.run_cdc_order_relay(spark, os.path.join(binlog_files, "*"), out, ckpt,
                                       AVAILABLE_NOW, max_files_per_trigger=1))
    got = spark.read.schema("entry_id bigint, row_no int, value string").json(out).collect()
    want = cdc.cdc_order_relay(spark, small).collect()
    norm = lambda rows: sorted((r[0], r[1], json.dumps(json.loads(r[2]), sort_keys=True))
                               for r in rows)
    assert norm(got) == norm(want)


def test_log_collector_archives_and_routes_once(spark, small, log_files, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(slogs.run_log_collector(spark, os.path.join(log_files, "*"), out, ckpt,
                                      AVAILABLE_NOW, max_files_per_trigger=1))
    want = logs.log_collect(spark, small).collect()
    topics = spark.read.text(os.path.join(out, "topics")).collect()
    archive = spark.read.text(os.path.join(out, "archive")).collect()
    norm = lambda vals: sorted(json.dumps(json.loads(v), sort_keys=True) for v in vals)
    assert norm(r["value"] for r in topics) == norm(r["value"] for r in want)
    routed = {json.dumps(json.loads(r["value"]), sort_keys=True): r["topic"] for r in want}
    assert all(routed[json.dumps(json.loads(r["value"]), sort_keys=True)] == r["topic"]
               for r in topics)
    assert sorted(str(r["log_date"]) for r in archive) == sorted(r["log_date"] for r in want)
    assert {r["topic"] for r in topics} <= {"startup", "event"}


def test_event_window_stream_equals_batch(spark, small, log_files, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(slogs.run_event_counts_windowed(spark, os.path.join(log_files, "*"), out, ckpt,
                                              trigger=AVAILABLE_NOW, max_files_per_trigger=1))
    got = spark.read.parquet(out).select("window_start", "evid", "events")
    want = (logs.event_log_table(spark, small)
            .groupBy(F.window(F.timestamp_millis("ts"), "10 minutes").start.alias("w"), "evid")
            .count())
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)


def test_sale_detail_stream_equals_batch(spark, small, binlog_files, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(ssales.run_stream_sale_detail(spark, os.path.join(binlog_files, "*"), out, ckpt,
                                            small, AVAILABLE_NOW, max_files_per_trigger=1))
    got = (spark.read.schema(ssales.SALE_SCHEMA).parquet(os.path.join(out, "sale"))
           .select(*sales.SALE_COLUMNS))
    want = sales.sale_detail_as_of_order(spark, small)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)


def test_sale_detail_stream_works_out_merged_rows_once(spark, small, binlog_files, tmp_path, monkeypatch):
    merged, merge = {}, ssales.merge_into_partitions

    def noted(updates, path, *args, **kwargs):
        merged[os.path.basename(path)] = updates, updates.storageLevel.useMemory
        return merge(updates, path, *args, **kwargs)

    monkeypatch.setattr(ssales, "merge_into_partitions", noted)
    await_all(ssales.run_stream_sale_detail(spark, os.path.join(binlog_files, "*"), str(tmp_path / "out"),
                                            str(tmp_path / "ckpt"), small, AVAILABLE_NOW))
    assert all(merged[name][1] for name in ("_orders", "_lines", "_user_changes", "sale"))
    assert not any(updates.storageLevel.useMemory for updates, _ in merged.values())


def test_sale_detail_stream_reads_only_what_it_needs_of_its_tables(spark, small, binlog_files, tmp_path, monkeypatch):
    read, in_buckets = [], ssales._in_buckets
    changes_kept, as_of = [], ssales.users_as_of

    def noted(spark, path, *args):
        if ssales.table_exists(spark, path):
            read.append(os.path.basename(path))
        return in_buckets(spark, path, *args)

    def noted_profiles(orders, changes):
        changes_kept.append(changes.storageLevel.useMemory)
        return as_of(orders, changes)

    monkeypatch.setattr(ssales, "_in_buckets", noted)
    monkeypatch.setattr(ssales, "users_as_of", noted_profiles)
    await_all(ssales.run_stream_sale_detail(spark, os.path.join(binlog_files, "*"), str(tmp_path / "out"),
                                            str(tmp_path / "ckpt"), small, AVAILABLE_NOW))
    # The only batch does not look up its own orders by buyer, and reads profile changes once.
    assert read == ["_orders", "_lines", "_user_changes"] and changes_kept == [True]


def test_daily_dedup_drops_launches_for_closed_days(spark, tmp_path):
    from rows import launch
    from shoppulse.sources.schemas import APP_LOGS_SCHEMA
    day = 1_604_534_400_000  # 2020-11-05 00:00 UTC
    hour = 3_600_000
    # Spark judges lateness against the watermark of the batch before, so
    # the launch for the closed day comes two batches after the jump.
    batches = [[(1, day + 1 * hour, "c", launch("a", "1", 0))],
               [(2, day + 30 * hour, "c", launch("b", "1", 0))],
               [(4, day + 29 * hour, "c", launch("b", "0", 0))],
               [(3, day + 0 * hour, "c", launch("a", "0", 0))]]
    src = str(tmp_path / "in")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, APP_LOGS_SCHEMA).coalesce(1).write.parquet(f"{src}/p{i}")
        for name in os.listdir(f"{src}/p{i}"):
            os.utime(f"{src}/p{i}/{name}", (1_000_000 + i, 1_000_000 + i))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(slogs.run_stream_daily_dedup(spark, f"{src}/*", out, ckpt, "2 hours",
                                           AVAILABLE_NOW, max_files_per_trigger=1))
    got = sorted((r["mid"], r["log_date"], r["uid"])
                 for r in spark.read.schema(DAU_SCHEMA).parquet(out).collect())
    assert got == [("a", "2020-11-05", "1"), ("b", "2020-11-06", "0")]


def test_copies_in_later_files_are_collected_once(spark, small, tmp_path):
    from shoppulse.sources.schemas import APP_LOGS_SCHEMA
    df = spark.read.parquet(os.path.join(small, "app_logs.parquet")).orderBy("msg_offset")
    rows = df.collect()
    # copies arrive a few files after their original, in offset order otherwise
    files = [sorted(rows[:len(rows) // 2], key=lambda r: r[0]),
             sorted(rows[len(rows) // 2:] + rows[len(rows) // 2 - 20:len(rows) // 2],
                    key=lambda r: r[0])]
    src = str(tmp_path / "in")
    for i, chunk in enumerate(files):
        spark.createDataFrame(chunk, APP_LOGS_SCHEMA).coalesce(1).write.parquet(f"{src}/p{i}")
        for name in os.listdir(f"{src}/p{i}"):
            os.utime(f"{src}/p{i}/{name}", (1_000_000 + i, 1_000_000 + i))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(slogs.run_log_collector(spark, f"{src}/*", out, ckpt, AVAILABLE_NOW,
                                      max_files_per_trigger=1))
    topics = spark.read.text(os.path.join(out, "topics")).collect()
    want = logs.log_collect(spark, small).collect()
    norm = lambda vals: sorted(json.dumps(json.loads(v), sort_keys=True) for v in vals)
    assert norm(r["value"] for r in topics) == norm(r["value"] for r in want)


def test_sale_detail_stream_ignores_arrival_order(spark, small, tmp_path):
    df = spark.read.parquet(os.path.join(small, "binlog_entries.parquet"))
    files = split_into_files(spark, df, str(tmp_path / "in"), 4, 23)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(ssales.run_stream_sale_detail(spark, os.path.join(files, "*"), out, ckpt,
                                            small, AVAILABLE_NOW, max_files_per_trigger=1))
    got = (spark.read.schema(ssales.SALE_SCHEMA).parquet(os.path.join(out, "sale"))
           .select(*sales.SALE_COLUMNS))
    want = sales.sale_detail_as_of_order(spark, small)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)
