"""Questions that join app activity with orders: which launch led to an order, who buys most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.asof import as_of_join
from shoppulse.operators.ranks import with_rows_below
from shoppulse.operators.tables import stored
from shoppulse.plans.logs import launches
from shoppulse.plans.orders import orders_with_entry, parse_orders


def _named(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def order_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and turnover per creation day and channel of the buyer's last launch before.

    The order's time is when its winning image entered the change feed. Orders without a
    launch, or whose launch names no channel, are credited to the null channel.
    """
    orders = orders_with_entry(spark, tables_dir).select(
        F.when(F.col("user_id") != "", F.col("user_id")).alias("buyer"), "exec_ms", "create_date", "total_amount")
    before = _named(launches(spark, tables_dir), "uid").select(F.col("uid").alias("buyer"), "ts", "msg_offset", "ch")
    credited = as_of_join(orders, before, "buyer", "exec_ms", "ts", ["msg_offset"])
    return credited.groupBy("create_date", F.col("match.ch").alias("ch")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("double").alias("gmv"))


def buyer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer's last order day, orders and amount, each scored from 1 to 5.

    A score is 1 plus the whole part of five times the share of buyers who are strictly
    worse, so equal buyers score alike.
    """
    buyers = stored(_named(parse_orders(spark, tables_dir), "user_id").groupBy("user_id").agg(
        F.max("create_date").alias("last_date"), F.count("*").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")), "buyers")
    measures = {"last_date": "recency", "orders": "frequency", "amount": "amount"}
    ranked = with_rows_below(buyers, {column: f"{name}_below" for column, name in measures.items()})
    scores = [(1 + F.floor(5 * F.col(f"{name}_below") / buyers.count())).cast("int").alias(f"{name}_score")
              for name in measures.values()]
    return ranked.select("user_id", "last_date", "orders", "amount", *scores)
