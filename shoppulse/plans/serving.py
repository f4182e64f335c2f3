"""Dashboard queries answered from the maintained tables.

The streams (or the batch jobs) keep the daily-active-device table by
log_date, the order table by create_date and the device table of first
launches. A dashboard refresh then reads one or two date partitions instead
of re-parsing raw messages, so its cost follows the day's size, not the
history's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.times import calendar_day
from shoppulse.operators.tables import read_partitioned, table_exists
from shoppulse.sources.schemas import DAU_SCHEMA, ORDER_TABLE_SCHEMA

DEVICE_SCHEMA = "mid string, uid string, appid string, area string, os string, ch string, " \
                "type string, vs string, log_date string, log_hour string, ts bigint, bucket int"


def _days(date: str) -> list[str]:
    day = calendar_day(date)
    return [(day - dt.timedelta(days=1)).isoformat(), date] if day else []


def dau_total(spark: SparkSession, dau_path: str, date: str) -> DataFrame:
    """Active devices on ``date``: the row count of its DAU partition."""
    return (read_partitioned(spark, dau_path, DAU_SCHEMA).where(F.col("log_date") == date)
            .agg(F.count("*").alias("dau")))


def dau_hourly(spark: SparkSession, dau_path: str, date: str) -> DataFrame:
    """Devices per hour of their first launch on ``date``."""
    return (read_partitioned(spark, dau_path, DAU_SCHEMA).where(F.col("log_date") == date)
            .groupBy("log_hour").agg(F.count("*").alias("dau")))


def new_devices(spark: SparkSession, devices_path: str, date: str) -> DataFrame:
    """Devices whose first launch ever is on ``date`` (device table)."""
    return (spark.read.schema(DEVICE_SCHEMA).parquet(devices_path)
            .where(F.col("log_date") == date).agg(F.count("*").alias("new_mid")))


def gmv_total(spark: SparkSession, orders_path: str, date: str) -> DataFrame:
    """Turnover of orders created on ``date``; null when none."""
    return (read_partitioned(spark, orders_path, ORDER_TABLE_SCHEMA)
            .where(F.col("create_date") == date)
            .agg(F.sum("total_amount").cast("double").alias("gmv")))


def _by_day(hours: DataFrame, total: str, series: str) -> DataFrame:
    """Hourly ``day, hour, value`` rows as one row per day: their sum and an hour-to-value map."""
    filled = F.when(F.col("value").isNotNull(), F.struct("hour", F.col("value").cast("double")))
    return hours.groupBy("day").agg(F.sum("value").alias(total),
                                    F.map_from_entries(F.sort_array(F.collect_list(filled))).alias(series))


def dashboard_days(spark: SparkSession, dau_path: str, devices_path: str,
                   orders_path: str) -> DataFrame:
    """What the dashboard shows for every day, from the stored tables alone.

    ``dau``, ``new_mid`` and ``order_amount`` are the day's tiles, the amount null without
    a readable one; ``dau_hours`` and ``order_amount_hours`` map the hours that have data.
    A table that doesn't exist yet counts as empty.
    """
    def rows(path: str, schema) -> DataFrame:
        return (read_partitioned(spark, path, schema) if table_exists(spark, path)
                else spark.createDataFrame([], schema))

    active = rows(dau_path, DAU_SCHEMA).groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
    new = rows(devices_path, DEVICE_SCHEMA).groupBy(F.col("log_date").alias("day")).agg(F.count("*").alias("new_mid"))
    orders = rows(orders_path, ORDER_TABLE_SCHEMA).groupBy(
        F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
    days = (_by_day(active.agg(F.count("*").alias("value")), "dau", "dau_hours").join(new, "day", "full")
            .join(_by_day(orders.agg(F.sum("total_amount").alias("value")), "order_amount", "order_amount_hours"),
                  "day", "full"))
    no_hours = F.create_map().cast("map<string,double>")
    return days.select("day", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("new_mid", F.lit(0)).alias("new_mid"),
                       F.col("order_amount").cast("double").alias("order_amount"),
                       F.coalesce("dau_hours", no_hours).alias("dau_hours"),
                       F.coalesce("order_amount_hours", no_hours).alias("order_amount_hours"))


def realtime_hours(spark: SparkSession, dau_path: str, orders_path: str, metric: str,
                   date: str) -> DataFrame:
    """Hourly values for ``date`` ('today') and the day before ('yesterday');
    only those two partitions are read."""
    days = _days(date)
    label = F.when(F.col("d") == date, F.lit("today")).otherwise(F.lit("yesterday"))
    if metric == "dau":
        rows = (read_partitioned(spark, dau_path, DAU_SCHEMA)
                .where(F.col("log_date").isin(days))
                .groupBy(F.col("log_date").alias("d"), F.col("log_hour").alias("hour"))
                .agg(F.count("*").cast("double").alias("value")))
    elif metric == "order_amount":
        rows = (read_partitioned(spark, orders_path, ORDER_TABLE_SCHEMA)
                .where(F.col("create_date").isin(days))
                .groupBy(F.col("create_date").alias("d"), F.col("create_hour").alias("hour"))
                .agg(F.sum("total_amount").cast("double").alias("value")))
    else:
        return spark.createDataFrame([], "day string, hour string, value double")
    return rows.select(label.alias("day"), "hour", "value")
