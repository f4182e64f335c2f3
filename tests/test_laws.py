"""Invariants that tie the queries together, on the sample tables."""

import pytest
from pyspark.sql import functions as F

from shoppulse.plans import DEFAULT_DATE, cdc, devices, events, logs, orders, reports, sales


def test_hours_sum_to_the_day(spark, small):
    total = devices.dau_total(spark, small).first()["dau"]
    assert devices.dau_hourly(spark, small).agg(F.sum("dau")).first()[0] == total
    chart = reports.hourly_compare_chart(spark, small).agg(F.sum("today")).first()[0]
    assert chart == total
    gmv = orders.gmv_total(spark, small).first()["gmv"]
    hourly = orders.gmv_hourly(spark, small).agg(F.sum("gmv")).first()[0]
    assert hourly == pytest.approx(gmv)
    last = reports.cumulative_today_vs_yesterday(spark, small).where("hour = '23'").first()
    assert last["dau_today"] == total and last["gmv_today"] == pytest.approx(gmv or 0.0)


def test_device_counts_agree(spark, small):
    series = {r["log_date"]: r for r in devices.dau_daily_series(spark, small).collect()}
    distinct = logs.parse_startup_logs(spark, small).select("mid").distinct().count()
    assert sum(r["new_mid"] for r in series.values()) == distinct
    assert all(r["new_mid"] <= r["dau"] for r in series.values())
    day = series[DEFAULT_DATE]
    assert devices.dau_total(spark, small).first()["dau"] == day["dau"]
    assert devices.new_devices(spark, small).first()["new_mid"] == day["new_mid"]
    by_channel = devices.new_devices_by_channel(spark, small).groupBy("first_date").agg(
        F.sum("new_mid").alias("n")).collect()
    assert {r["first_date"]: r["n"] for r in by_channel} == {
        d: r["new_mid"] for d, r in series.items() if r["new_mid"]}
    for r in devices.rolling_active_devices(spark, small).collect():
        assert r["dau"] <= r["wau"] <= r["mau"] <= distinct


def test_shares_sum_to_one(spark, small):
    for df, key in ((devices.version_adoption(spark, small), "log_date"),
                    (events.page_transitions(spark, small), "pgid")):
        for r in df.groupBy(key).agg(F.sum("share").alias("s")).collect():
            assert r["s"] == pytest.approx(1.0)
    for r in (sales.brand_sales_share(spark, small).groupBy("dt")
              .agg(F.sum("share").alias("s")).collect()):
        assert r["s"] is None or r["s"] == pytest.approx(1.0)
    ranks = events.page_flow_rank(spark, small).agg(F.sum("rank"), F.min("rank")).first()
    assert ranks[0] == pytest.approx(1.0) and ranks[1] > 0


def test_routes_and_images_partition_the_input(spark, small):
    collected = logs.log_collect(spark, small)
    rejected = logs.log_rejects(spark, small).where("reason = 'not_json'")
    offsets = logs.parsed_messages(spark, small).select("msg_offset").distinct().count()
    assert collected.count() + rejected.count() == offsets
    launches = logs.parse_startup_logs(spark, small).count()
    assert collected.where("topic = 'startup'").count() >= launches
    images = cdc.cdc_order_relay(spark, small).count()
    accepted = orders.order_images(cdc.entries(spark, small)).where("reason IS NULL") \
        .select("entry_id", "row_no").distinct().count()
    assert accepted + orders.order_rejects(spark, small).count() == images


def test_cube_and_map_totals(spark, small):
    cube = sales.age_gender_cube(spark, small)
    detail = sales.sale_detail_build(spark, small).groupBy("dt").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("sku_num"), F.lit(0)).alias("units"))
    want = {r["dt"]: (r["lines"], r["units"]) for r in detail.collect()}
    got = {r["dt"]: (r["lines"], r["units"])
           for r in cube.where("age_band = 'all' AND gender = 'all'").collect()}
    assert got == want
    provinces = spark.read.parquet(f"{small}/base_province.parquet").count()
    assert sales.province_sales(spark, small).count() == provinces
    gmv_series = {r["create_date"]: r["orders"] for r in
                  orders.gmv_daily_series(spark, small).collect()}
    by_province = orders.gmv_by_province(spark, small).groupBy("create_date").agg(
        F.sum("orders").alias("n")).collect()
    assert {r["create_date"]: r["n"] for r in by_province} == gmv_series
