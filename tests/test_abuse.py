"""Coupon alerts equal a plain count over all claims, whatever order they arrive in."""

from test_streaming import split_into_files

from shoppulse.plans import logs
from shoppulse.streaming import abuse
from shoppulse.streaming.common import AVAILABLE_NOW, await_all


def _expected(spark, folder, min_users, minutes):
    claims = [r for r in logs.event_log_table(spark, folder).collect() if r["evid"] == "coupon_claim" and r["uid"]]
    out = set()
    for c in claims:
        users = {d["uid"] for d in claims if d["mid"] == c["mid"] and c["ts"] - minutes * 60_000 < d["ts"] <= c["ts"]}
        if len(users) >= min_users:
            out.add((c["msg_offset"], c["mid"], c["uid"], c["ts"], len(users)))
    return out


def test_alerts_do_not_depend_on_arrival(spark, odd, tmp_path):
    want = _expected(spark, odd, 2, 600)
    assert want
    raw = spark.read.parquet(f"{odd}/app_logs.parquet")
    claims = raw.where("body like '%coupon_claim%'")
    landed = split_into_files(spark, claims, str(tmp_path / "in"), 3, seed=4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all(abuse.run_coupon_abuse(spark, f"{landed}/*", out, ckpt, 2, 600, AVAILABLE_NOW, max_files_per_trigger=1))
    rows = spark.read.schema(abuse.ALERT_SCHEMA).parquet(f"{out}/alerts").drop("bucket").collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_registered_parameters(spark, odd):
    rows = abuse.stream_coupon_abuse(spark, odd).collect()
    assert set(map(tuple, rows)) == _expected(spark, odd, abuse.MIN_USERS, abuse.MINUTES)
