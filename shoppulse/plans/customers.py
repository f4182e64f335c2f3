"""What is known of each user from app and shop together: profile, carts, orders, province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.times import utc_date
from shoppulse.operators.keyed import last_per_key
from shoppulse.plans.cdc import user_dim_upsert
from shoppulse.plans.devices import dau_backfill
from shoppulse.plans.logs import activity, events
from shoppulse.plans.orders import order_lines, orders_with_entry, parse_orders
from shoppulse.plans.sales import sale_detail_build
from shoppulse.sources.tables import base_province, sku_info


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a user put in the cart on any device and has not bought since, with
    name and price, for reminders. The order's time is when it entered the change feed."""
    adds = (events(spark, tables_dir).where("evid = 'add_cart' and uid != '' and itemid is not null")
            .select("msg_offset", "uid", "itemid", "ts").distinct()
            .groupBy("uid", "itemid").agg(F.count("*").alias("adds"), F.max("ts").alias("last_add_ms")))
    orders = orders_with_entry(spark, tables_dir).select(F.col("id").alias("order_id"), F.col("user_id").alias("uid"), "exec_ms")
    bought = (order_lines(spark, tables_dir).select("order_id", "sku_id").join(orders, "order_id")
              .groupBy("uid", "sku_id").agg(F.max("exec_ms").alias("bought_ms")))
    left = (adds.withColumn("sku_id", F.col("itemid").cast("string")).join(bought, ["uid", "sku_id"], "left")
            .where("bought_ms is null or bought_ms < last_add_ms"))
    skus = sku_info(spark, tables_dir).select(F.col("sku_id").alias("itemid"), "sku_name", "price")
    return left.join(skus, "itemid", "left").select("uid", "itemid", "adds", "last_add_ms", "sku_name", "price")


def user_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user of the user table, the app or the orders: profile, devices, active
    days, orders, amount and the brand bought most."""
    seen = (activity(spark, tables_dir).groupBy(F.col("uid").alias("user_id"), "mid", utc_date(F.col("ts")).alias("day"))
            .agg(F.max("ts").alias("ts")).groupBy("user_id")
            .agg(F.count_distinct("mid").alias("devices"), F.count_distinct("day").alias("active_days"),
                 F.max("ts").alias("last_active_ms")))
    orders = parse_orders(spark, tables_dir).groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("amount"), F.max("create_date").alias("last_order_date"))
    units = (sale_detail_build(spark, tables_dir).where("sku_tm_id is not null").groupBy("user_id", "sku_tm_id")
             .agg(F.sum(F.coalesce("sku_num", F.lit(0))).alias("units")))
    brands = units.groupBy("user_id").agg(F.min(F.struct(-F.col("units"), "sku_tm_id"))["sku_tm_id"].alias("top_tm_id"))
    users = user_dim_upsert(spark, tables_dir).select(
        F.col("id").alias("user_id"), F.lit(True).alias("registered"), "gender", "user_level")
    every = users.join(seen, "user_id", "full").join(orders, "user_id", "full").join(brands, "user_id", "left")
    zero = F.lit(0)
    return every.where("user_id != ''").select(
        "user_id", F.coalesce("registered", F.lit(False)).alias("registered"), "gender", "user_level",
        F.coalesce("devices", zero).alias("devices"), F.coalesce("active_days", zero).alias("active_days"), "last_active_ms",
        F.coalesce("orders", zero).alias("orders"), F.coalesce("amount", zero).cast("decimal(38,2)").alias("amount"),
        "last_order_date", "top_tm_id")


def province_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices per province that their user's latest order was delivered to.

    Devices without a user, or whose user never ordered, count under the null province.
    """
    devices = dau_backfill(spark, tables_dir).groupBy("log_date", F.col("uid").alias("user_id")).agg(F.count("*").alias("n"))
    orders = parse_orders(spark, tables_dir).where("user_id != ''").select(
        "user_id", F.translate("create_time", "/", "-").alias("time"), "id", "province_id")
    latest = last_per_key(orders, ["user_id"], ["time", "id"]).select("user_id", "province_id")
    counts = devices.join(latest, "user_id", "left").groupBy("log_date", "province_id").agg(F.sum("n").alias("dau"))
    names = base_province(spark, tables_dir).select(F.col("id").cast("string").alias("province_id"), F.col("name").alias("province_name"))
    return counts.join(names, "province_id", "left").select("log_date", "province_id", "province_name", "dau")
