"""The live chain equals the batch answers, also when files come one by one and jobs stop between."""

import shutil

import oracle
from rows import entry, event, image, launch, write_tables

from shoppulse.plans import devices, orders, reports
from shoppulse.streaming import live
from shoppulse.streaming.common import AVAILABLE_NOW, await_all

HOUR = 3_600_000


def _expected(spark, folder):
    """Each day's figures from the batch reports, which read all raw rows."""
    days = {r[0] for r in devices.dau_backfill(spark, folder).select("log_date").distinct().collect()}
    days |= {r[0] for r in orders.parse_orders(spark, folder).select("create_date").distinct().collect()}
    hours = lambda metric, d: reports.hour_map(spark, folder, metric, d).first()[0]
    return {d: (devices.dau_total(spark, folder, d).first()[0], devices.new_devices(spark, folder, d).first()[0],
                orders.gmv_total(spark, folder, d).first()[0], hours("dau", d), hours("order_amount", d)) for d in days}


def test_chain_with_stops_late_launches_and_copies(spark, tmp_path):
    """Made-up messages in two deliveries; the second has an earlier launch and repeats."""
    day = 20_000 * 24 * HOUR
    first = [(1, day + 9 * HOUR, launch("a", "u1", 0)), (2, day + 9 * HOUR, event("a", "view_item", 1)),
             (3, day + 30 * HOUR, launch("b", "u2", 0)), (4, day, "not json"), (5, day + 31 * HOUR, launch("a", None, 0))]
    second = [first[0], (6, day + 2 * HOUR, launch("a", "u1", 0)), (7, day + HOUR, launch("b", "u2", 0)),
              (8, day + 10 * HOUR, launch("a", "u1", 0)), (9, day, launch("", "u1", 0))]
    order = lambda n, i, amount, at: entry(n, "order_info", "INSERT", [([], image(
        id=i, total_amount=amount, create_time=at, consignee_tel="13800001111", user_id="u1"))])
    feed = [order(1, "o1", "10.50", "2024-10-05 08:00:00"), order(2, "o2", "bad", "2024-10-06 08:00:00"),
            order(3, None, "1", "2024-10-06 08:00:00")]
    later = [feed[0], order(4, "o1", "7.25", "2024-10-05 09:00:00"), order(5, "o3", "1", "no time")]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for name, logs, changes in (("first", first, feed), ("second", second, later)):
        part = write_tables(spark, str(tmp_path / name), app_logs=logs, binlog=changes)
        for table in ("app_logs", "binlog_entries"):
            shutil.copytree(f"{part}/{table}.parquet", f"{tmp_path}/landed/{table}/{name}",
                            ignore=shutil.ignore_patterns("_*", ".*"))
        await_all(live.run_publishers(spark, f"{tmp_path}/landed/app_logs/*", f"{tmp_path}/landed/binlog_entries/*",
                                      out, ckpt, AVAILABLE_NOW))
        await_all(live.run_table_keepers(spark, out, ckpt, AVAILABLE_NOW, max_files_per_trigger=1))
    got = {r[0]: tuple(r)[1:] for r in live.dashboard(spark, out).collect()}
    assert got == _expected(spark, write_tables(spark, str(tmp_path / "both"), app_logs=first + second, binlog=feed + later))
    phones = {r[0] for r in spark.read.parquet(f"{out}/orders").select("consignee_tel").collect()}
    assert phones == {"*******1111"}


def test_live_dashboard_equals_batch_reports(spark, odd):
    got = {r["day"]: tuple(r)[1:] for r in live.live_dashboard(spark, odd).collect()}
    sample = sorted(got)[3:5]
    days = {r[0] for r in devices.dau_backfill(spark, odd).select("log_date").distinct().collect()}
    days |= {r[0] for r in orders.parse_orders(spark, odd).select("create_date").distinct().collect()}
    assert set(got) == days
    for d in sample:
        want = (devices.dau_total(spark, odd, d).first()[0], devices.new_devices(spark, odd, d).first()[0],
                orders.gmv_total(spark, odd, d).first()[0], reports.hour_map(spark, odd, "dau", d).first()[0],
                reports.hour_map(spark, odd, "order_amount", d).first()[0])
        assert oracle._norm(got[d]) == oracle._norm(want)
    assert all(sum(v[3].values()) == v[0] >= v[1] for v in got.values())
