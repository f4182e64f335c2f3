"""Sessions, attribution, segments and corrections against plain Python over the same rows."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shoppulse.plans import corrections, journeys, logs, orders

IDLE = 1_800_000


@pytest.fixture(scope="module")
def launches(spark, odd):
    return [r.asDict() for r in logs.parse_startup_logs(spark, odd).collect()]


@pytest.fixture(scope="module")
def device_sessions(spark, odd, launches):
    """Sessions of each device as lists of messages."""
    told = defaultdict(list)
    for r in launches + [r.asDict() for r in logs.event_log_table(spark, odd).collect()]:
        told[r["mid"]].append(r)
    out = []
    for rows in told.values():
        rows.sort(key=lambda r: r["ts"])
        for i, r in enumerate(rows):
            if i == 0 or r["ts"] - rows[i - 1]["ts"] >= IDLE:
                out.append([])
            out[-1].append(r)
    return out


def test_orders_are_credited_to_the_last_launch(spark, odd, launches):
    by_user = defaultdict(list)
    for r in launches:
        by_user[r["uid"]].append((r["ts"], r["msg_offset"], r["ch"]))
    count, amount = Counter(), {}
    for o in orders.orders_with_entry(spark, odd).collect():
        before = [x for x in by_user[o["user_id"]] if o["user_id"] and x[0] <= o["exec_ms"]]
        key = o["create_date"], max(before, key=lambda x: x[:2])[2] if before else None
        count[key] += 1
        if o["total_amount"] is not None:
            amount[key] = amount.get(key, 0) + o["total_amount"]
    got = journeys.order_channel_attribution(spark, odd).collect()
    assert {(r["create_date"], r["ch"]): r["orders"] for r in got} == count
    for r in got:
        want = amount.get((r["create_date"], r["ch"]))
        assert r["gmv"] == (None if want is None else pytest.approx(float(want)))


def test_buyers_are_scored_by_who_is_worse(spark, odd):
    buyers = defaultdict(list)
    for o in orders.parse_orders(spark, odd).collect():
        if o["user_id"]:
            buyers[o["user_id"]].append(o)
    value = {u: (max(o["create_date"] for o in os), len(os), sum((o["total_amount"] or Decimal(0) for o in os), Decimal(0)))
             for u, os in buyers.items()}
    score = lambda i, v: 1 + 5 * sum(w[i] < v[i] for w in value.values()) // len(value)
    want = {(u, *v, *(score(i, v) for i in range(3))) for u, v in value.items()}
    assert set(map(tuple, journeys.buyer_segments(spark, odd).collect())) == want


def _figures(launches, order_rows):
    """Hourly figures of some launches and order images."""
    out, firsts, per_day, last = Counter(), {}, {}, {}
    for r in launches:
        per_day[r["mid"], r["log_date"]] = min(per_day.get((r["mid"], r["log_date"]), (2**63,)), (r["ts"], r["log_date"], r["log_hour"]))
        firsts[r["mid"]] = min(firsts.get(r["mid"], (2**63,)), (r["ts"], r["log_date"], r["log_hour"]))
    for metric, found in (("dau", per_day), ("new_mid", firsts)):
        for _, day, hour in found.values():
            out[metric, day, hour] += 1
    for o in sorted(order_rows, key=lambda o: (o["entry_id"], o["row_no"])):
        last[o["id"]] = o
    for o in last.values():
        out["order_amount", o["create_date"], o["create_hour"]] += o["total_amount"] or 0
    return Counter({k: v for k, v in out.items() if v})


def test_corrections_lead_to_the_new_totals(spark, odd, launches, tmp_path):
    since = corrections.SINCE_MS
    raw = spark.read.parquet(f"{odd}/app_logs.parquet")
    feed = spark.read.parquet(f"{odd}/binlog_entries.parquet")
    first = raw.where(F.col("recv_ms") >= since).agg(F.min("msg_offset")).first()[0]
    entry = feed.where(F.col("exec_ms") >= since).agg(F.min("entry_id")).first()[0]
    images = orders.typed_orders(orders.order_images(feed)).collect()
    old = _figures([r for r in launches if r["msg_offset"] < first], [o for o in images if o["entry_id"] < entry])
    new = _figures(launches, images)
    changes = corrections.dashboard_corrections(spark, odd)
    got = {tuple(r)[:3]: r["change"] for r in changes.collect()}
    assert got == {k: new[k] - old[k] for k in old.keys() | new.keys() if new[k] != old[k]}
    assert min(got.values()) < 0
    path = str(tmp_path / "totals")
    corrections.apply_corrections(corrections.dashboard_corrections(spark, odd, 0), path, 1)
    stored = lambda: {tuple(r)[:3]: r["value"] for r in corrections.totals(spark, path).collect()}
    assert stored() == dict(new)
    back = spark.createDataFrame([(*k, -v) for k, v in list(got.items())[:9]], "metric string, day string, hour string, change decimal(38,2)")
    for batch in (2, 2, 1):  # repeated batches add nothing
        corrections.apply_corrections(back, path, batch)
    assert stored() == {k: v - (got[k] if k in list(got)[:9] else 0) for k, v in new.items() if v - (got[k] if k in list(got)[:9] else 0)}
