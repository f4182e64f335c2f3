"""The dashboard's reports: headline tiles, hourly series for a day and the
day before, charts aligned on 24 hours, JSON payloads and a daily rollup."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions.times import calendar_day
from shoppulse.plans import DEFAULT_DATE
from shoppulse.plans.devices import (dau_daily_series, dau_total, earliest_launch_per_day,
                                     launches_between, new_devices)
from shoppulse.plans.orders import buyer_daily, gmv_daily_series, gmv_total, parse_orders
from shoppulse.plans.sales import sale_detail_build

METRICS = ("dau", "order_amount")
# Headline tiles in display order: id and label.
TILES = [(1, "dau", "新增日活"), (2, "new_mid", "新增设备"), (3, "order_amount", "新增交易额")]


def _yesterday(date: str) -> str | None:
    day = calendar_day(date)
    return day and (day - _dt.timedelta(days=1)).isoformat()


def _label(day_col: str, date: str, yesterday: str):
    return (F.when(F.col(day_col) == F.lit(date), F.lit("today"))
            .when(F.col(day_col) == F.lit(yesterday), F.lit("yesterday")))


def realtime_hours_dau(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """First-launch devices per hour for ``date`` ('today') and the day before."""
    yesterday = _yesterday(date)
    if yesterday is None:
        first = last = "invalid"
    else:
        first, last = yesterday, date
    firsts = earliest_launch_per_day(launches_between(spark, tables_dir, first, last))
    return (firsts.groupBy("log_date", "log_hour").agg(F.count("*").alias("value"))
            .select(_label("log_date", date, yesterday or "").alias("day"),
                    F.col("log_hour").alias("hour"), "value"))


def realtime_hours_gmv(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Order turnover per creation hour for ``date`` ('today') and the day before."""
    yesterday = _yesterday(date)
    orders = parse_orders(spark, tables_dir)
    days = [date, yesterday] if yesterday else []
    orders = orders.where(F.col("create_date").isin(*days) if days else F.lit(False))
    return (orders.groupBy("create_date", "create_hour")
            .agg(F.sum("total_amount").cast("double").alias("value"))
            .select(_label("create_date", date, yesterday or "").alias("day"),
                    F.col("create_hour").alias("hour"), "value"))


def _hours(spark: SparkSession, metric: str, tables_dir: str, date: str) -> DataFrame | None:
    if metric == "dau":
        return realtime_hours_dau(spark, tables_dir, date).withColumn(
            "value", F.col("value").cast("double"))
    if metric == "order_amount":
        return realtime_hours_gmv(spark, tables_dir, date)
    return None


def hour_map(spark: SparkSession, tables_dir: str, metric: str = "dau",
             date: str = DEFAULT_DATE) -> DataFrame:
    """One row: the date's hourly series as a sparse hour-to-value map ({}
    when empty); no rows for an unknown metric."""
    hours = _hours(spark, metric, tables_dir, date)
    if hours is None:
        return spark.createDataFrame([], "value_map map<string,double>")
    today = hours.where((F.col("day") == "today") & F.col("value").isNotNull())
    entries = F.sort_array(F.collect_list(F.struct("hour", "value")))
    return today.agg(F.map_from_entries(entries).alias("value_map"))


def hourly_compare_chart(spark: SparkSession, tables_dir: str, metric: str = "dau",
                         date: str = DEFAULT_DATE) -> DataFrame:
    """24 rows, hours 00-23: the metric for the day before and for ``date``,
    0 where an hour has no value."""
    hours = _hours(spark, metric, tables_dir, date)
    if hours is None:
        return spark.createDataFrame([], "hour string, yesterday double, today double")
    wide = hours.groupBy("hour").pivot("day", ["yesterday", "today"]).agg(F.sum("value"))
    clock = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    return (clock.join(wide, "hour", "left")
            .select("hour", F.coalesce("yesterday", F.lit(0.0)).alias("yesterday"),
                    F.coalesce("today", F.lit(0.0)).alias("today")))


def realtime_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Three tiles: active devices, new devices and turnover for ``date``."""
    values = [dau_total(spark, tables_dir, date).select(F.col("dau").cast("double").alias("v")),
              new_devices(spark, tables_dir, date).select(
                  F.col("new_mid").cast("double").alias("v")),
              gmv_total(spark, tables_dir, date).select(F.col("gmv").alias("v"))]
    rows = None
    for (pos, tile_id, name), v in zip(TILES, values):
        row = v.select(F.lit(pos).cast("int").alias("position"), F.lit(tile_id).alias("id"),
                       F.lit(name).alias("name"), F.col("v").alias("value"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def report_json(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The dashboard's three JSON payloads for ``date``."""
    tiles = realtime_total(spark, tables_dir, date)
    total = tiles.agg(F.to_json(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "id", "name", "value"))),
        lambda t: F.struct(t["id"].alias("id"), t["name"].alias("name"),
                           t["value"].alias("value")))).alias("payload"))
    total = total.select(F.lit("realtime-total").alias("endpoint"), "payload")
    out = total
    for metric in METRICS:
        hours = _hours(spark, metric, tables_dir, date).where(F.col("value").isNotNull())

        def day_map(day: str):
            picked = F.filter(F.col("entries"), lambda e: e["day"] == day)
            return F.map_from_entries(F.transform(
                picked, lambda e: F.struct(e["hour"].alias("hour"), e["value"].alias("value"))))

        payload = (hours.agg(F.sort_array(F.collect_list(F.struct("day", "hour", "value")))
                             .alias("entries"))
                   .select(F.lit(f"realtime-hours-{metric}").alias("endpoint"),
                           F.to_json(F.struct(day_map("yesterday").alias("yesterday"),
                                              day_map("today").alias("today"))).alias("payload")))
        out = out.unionByName(payload)
    return out


def daily_metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline metrics per day over the log and order sides."""
    logs_side = dau_daily_series(spark, tables_dir).withColumnRenamed("log_date", "day")
    orders_side = (gmv_daily_series(spark, tables_dir)
                   .select(F.col("create_date").alias("day"), "orders", "gmv"))
    buyers = buyer_daily(spark, tables_dir).select(F.col("create_date").alias("day"), "buyers")
    units = (sale_detail_build(spark, tables_dir).groupBy(F.col("dt").alias("day"))
             .agg(F.sum("sku_num").alias("units")))
    both = (logs_side.join(orders_side, "day", "full").join(buyers, "day", "left")
            .join(units, "day", "left"))
    zero = F.lit(0).cast("bigint")
    return both.select("day",
                       *[F.coalesce(c, zero).alias(c) for c in ("dau", "new_mid", "launches",
                                                                 "orders")],
                       "gmv", F.coalesce("buyers", zero).alias("buyers"),
                       F.coalesce(F.col("units").cast("bigint"), zero).alias("units"))


def cumulative_today_vs_yesterday(spark: SparkSession, tables_dir: str,
                                  date: str = DEFAULT_DATE) -> DataFrame:
    """Running first-launch devices and turnover through each hour of
    ``date`` and of the day before."""
    dau = hourly_compare_chart(spark, tables_dir, "dau", date).select(
        "hour", F.col("today").alias("d_t"), F.col("yesterday").alias("d_y"))
    gmv = hourly_compare_chart(spark, tables_dir, "order_amount", date).select(
        "hour", F.col("today").alias("g_t"), F.col("yesterday").alias("g_y"))
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = dau.join(gmv, "hour").select(
        "hour", *[F.sum(c).over(upto).alias(c) for c in ("d_t", "d_y", "g_t", "g_y")])
    return run.select("hour", F.col("d_t").alias("dau_today"),
                      F.col("d_y").alias("dau_yesterday"),
                      (F.col("d_t") - F.col("d_y")).alias("dau_change"),
                      F.col("g_t").alias("gmv_today"), F.col("g_y").alias("gmv_yesterday"),
                      F.when(F.col("g_y") != 0, F.col("g_t") / F.col("g_y")).alias("gmv_ratio"))
