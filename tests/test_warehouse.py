"""All tables are published together, only when they add up, and the last good run stays."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rows import event, launch, write_tables
from shoppulse.plans import devices, logs, orders, sales, warehouse


def test_rows_per_table_and_day(spark, odd):
    got = {(r["table_name"], r["day"]): r["rows"] for r in warehouse.warehouse_build(spark, odd).collect()}
    want = Counter()
    for name, df, day in (("launches", logs.parse_startup_logs, "log_date"), ("events", logs.event_log_table, "log_date"),
                          ("active_devices", devices.dau_backfill, "log_date"), ("orders", orders.parse_orders, "create_date"),
                          ("sales", sales.sale_detail_build, "dt")):
        want.update((name, r[0]) for r in df(spark, odd).select(day).collect())
    assert {k: n for k, n in got.items() if "rejects" not in k[0]} == want
    for name, df in (("log_rejects", logs.log_rejects), ("order_rejects", orders.order_rejects)):
        assert sum(n for k, n in got.items() if k[0] == name) == df(spark, odd).count()


def test_a_failed_run_leaves_the_last_version(spark, tmp_path):
    # Made-up messages; in the second run one offset carries two different messages.
    good = [(1, 1604545200000, launch("a", "1", 0)), (2, 1604545200000, event("a", "view_item")), (3, 1604545200000, "{")]
    out = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        warehouse.published_table(spark, out, "events")
    first = write_tables(spark, tmp_path / "first", app_logs=good + good[:1])
    versions = [warehouse.build_warehouse(spark, first, out)]
    bad = write_tables(spark, tmp_path / "bad", app_logs=[*good, (2, 1604545200000, event("b", "view_item"))])
    with pytest.raises(warehouse.CheckFailed, match="events"):
        warehouse.build_warehouse(spark, bad, out)
    assert [r["mid"] for r in warehouse.published_table(spark, out, "events").collect()] == ["a"]
    more = write_tables(spark, tmp_path / "more", app_logs=[*good, (4, 1604545200000, event("c", "view_item"))])
    versions.append(warehouse.build_warehouse(spark, more, out))
    assert len(set(versions)) == 2
    assert sorted(r["mid"] for r in warehouse.published_table(spark, out, "events").collect()) == ["a", "c"]
    assert warehouse.published_table(spark, out, "orders").count() == 0


def test_lost_messages_are_noticed(spark, tmp_path):
    folder = write_tables(spark, tmp_path, app_logs=[(i, 1604545200000, launch("a", "1", 0)) for i in range(3)])
    tables = warehouse.warehouse_tables(spark, folder)
    messages = spark.read.parquet(f"{folder}/app_logs.parquet")
    warehouse.check_tables(tables, messages)
    with pytest.raises(warehouse.CheckFailed, match="2020-11-05"):
        warehouse.check_tables(tables | {"launches": tables["launches"].where(F.col("msg_offset") != 1)}, messages)
