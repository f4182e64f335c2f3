"""Table-writing jobs: replays leave the same tables, deletes stay applied."""

import os

import oracle
from pyspark.sql import functions as F

from shoppulse.plans import cdc, devices, jobs, merges, orders
from shoppulse.sources.schemas import DAU_SCHEMA


def test_user_upserts_are_replay_safe(spark, small, tmp_path):
    out = str(tmp_path / "users")
    row = cdc.entries(spark, small).agg(F.min("entry_id").alias("a"),
                                        F.max("entry_id").alias("b")).first()
    mid = (row["a"] + row["b"]) // 2
    jobs.upsert_users(spark, small, out, (mid, row["b"]))
    jobs.upsert_users(spark, small, out, (row["a"], mid))
    jobs.upsert_users(spark, small, out, (row["a"], row["b"]))
    got = jobs.current_rows(spark, out).select(*cdc.USER_FIELDS, "applied_entry_id")
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(cdc.user_dim_upsert(spark, small))


def test_backfill_and_serving_day(spark, small, tmp_path):
    out = str(tmp_path / "dau")
    jobs.backfill_dau(spark, small, out)
    jobs.backfill_dau(spark, small, out)
    day = jobs.serving_day(spark, out, DAU_SCHEMA, "log_date", "2025-06-07")
    assert day.count() == devices.dau_total(spark, small, "2025-06-07").first()["dau"]
    assert "PartitionFilters: [isnotnull(log_date" in day._jdf.queryExecution().executedPlan() \
        .toString()


def test_incremental_merges_equal_rebuild(spark, small):
    for m in (None, 0, 10**15):
        got = merges.dau_incremental_merge(spark, small, m)
        assert oracle.rows_of_spark(got) == oracle.rows_of_spark(devices.dau_backfill(spark, small))
    got = merges.order_incremental_merge(spark, small)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(orders.parse_orders(spark, small))


def test_merging_a_batch_twice_changes_nothing(spark, small, tmp_path):
    from shoppulse.plans.logs import launch_rows, with_body
    from shoppulse.sources.tables import app_logs
    table = str(tmp_path / "dau")
    batch = launch_rows(with_body(app_logs(spark, small).select("msg_offset", "recv_ms",
                                                                "body")))
    merges.merge_launches(batch, table)
    first = oracle.rows_of_spark(spark.read.schema(DAU_SCHEMA).parquet(table))
    merges.merge_launches(batch, table)
    assert oracle.rows_of_spark(spark.read.schema(DAU_SCHEMA).parquet(table)) == first
    assert not os.listdir(table + "_staging")


def test_subscription_filter(spark, small):
    picked = cdc.subscribed(cdc.entries(spark, small), r"shopdb\.order_.*")
    tables = {r[0] for r in picked.select("table_name").distinct().collect()}
    assert tables <= {"order_info", "order_detail"} and "order_info" in tables


def test_a_key_that_moves_partition_leaves_no_stale_row(spark, tmp_path):
    from shoppulse.operators.tables import merge_into_partitions, read_partitioned
    schema = "id string, entry_id bigint, amount int, create_date string"
    table = str(tmp_path / "orders")
    first = spark.createDataFrame([("a", 1, 10, "2020-11-05"), ("b", 1, 20, "2020-11-06")], schema)
    merge_into_partitions(first, table, "create_date", ["id"], ["entry_id"], "last",
                          moved_keys=True)
    moved = spark.createDataFrame([("a", 2, 11, "2020-11-06")], schema)
    parts = merge_into_partitions(moved, table, "create_date", ["id"], ["entry_id"], "last",
                                  moved_keys=True)
    assert sorted(parts) == ["2020-11-05", "2020-11-06"]
    rows = sorted(tuple(r) for r in read_partitioned(spark, table, first.schema)
                  .select("id", "amount", "create_date").collect())
    assert rows == [("a", 11, "2020-11-06"), ("b", 20, "2020-11-06")]
    assert not os.listdir(table + "_staging")


def test_seen_set_only_grows_and_ignores_repeats(spark, small, tmp_path):
    from shoppulse.plans.logs import launch_rows, with_body
    from shoppulse.sources.schemas import SEEN_SCHEMA
    from shoppulse.sources.tables import app_logs
    out = str(tmp_path / "seen")
    raw = app_logs(spark, small).select("msg_offset", "recv_ms", "body")
    late = launch_rows(with_body(raw.where("msg_offset % 2 = 1")))
    early = launch_rows(with_body(raw.where("msg_offset % 2 = 0")))
    for launches in (late, early, late, early):
        jobs.append_seen_devices(launches, out)
    got = spark.read.schema(SEEN_SCHEMA).parquet(out).select("log_date", "mid")
    assert got.count() == got.distinct().count()
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(devices.seen_device_table(spark,
                                                                                       small))
