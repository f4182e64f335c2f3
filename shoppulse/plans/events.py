"""In-app events and cross-source activity: counts, item attention, page
navigation, funnels, device-user links and field profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions import jsonfields as J
from shoppulse.operators.graph import connected_components, pagerank
from shoppulse.plans.logs import events, has_mid, launches, parsed_messages, route
from shoppulse.plans.orders import parse_orders
from shoppulse.plans.sales import sale_detail_build
from shoppulse.session import checkpoint_root

# Event ids of item attention: a product view, a cart add and a favourite.
VIEW, CART, FAVORITE = "view_item", "add_cart", "favorite"


def event_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and sending devices per day and event id."""
    ev = events(spark, tables_dir).select("msg_offset", "log_date", "evid", "mid").distinct()
    return ev.groupBy("log_date", "evid").agg(F.count("*").alias("events"),
                                              F.count_distinct("mid").alias("devices"))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, cart adds, favourites and attentive devices per day and item."""
    ev = (events(spark, tables_dir)
          .where(F.col("itemid").isNotNull() & F.col("evid").isin(VIEW, CART, FAVORITE))
          .select("msg_offset", "log_date", "itemid", "evid", "mid").distinct())
    return ev.groupBy("log_date", "itemid").agg(
        F.count(F.when(F.col("evid") == VIEW, 1)).alias("views"),
        F.count(F.when(F.col("evid") == CART, 1)).alias("carts"),
        F.count(F.when(F.col("evid") == FAVORITE, 1)).alias("favorites"),
        F.count_distinct("mid").alias("devices"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from each page to each next page and their share of the page's moves."""
    ev = (events(spark, tables_dir)
          .where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
          .select("msg_offset", "pgid", "npgid").distinct())
    moves = ev.groupBy("pgid", "npgid").agg(F.count("*").alias("moves"))
    out = F.sum("moves").over(Window.partitionBy("pgid"))
    return moves.withColumn("share", F.col("moves") / out)


def page_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of the page-move graph weighted by moves."""
    edges = page_transitions(spark, tables_dir).select(
        F.col("pgid").alias("src"), F.col("npgid").alias("dst"),
        F.col("moves").cast("double").alias("weight"))
    return pagerank(edges).select(F.col("page").cast("int").alias("page"), "rank")


def event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: devices that viewed an item, and those that added a viewed
    item to the cart at or after viewing it the same day."""
    ev = events(spark, tables_dir).where(F.col("itemid").isNotNull()
                                         & F.col("evid").isin(VIEW, CART))
    per_item = ev.groupBy("log_date", "mid", "itemid").agg(
        F.min(F.when(F.col("evid") == VIEW, F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("evid") == CART, F.col("ts"))).alias("last_cart"))
    per_device = per_item.groupBy("log_date", "mid").agg(
        F.max(F.col("first_view").isNotNull()).alias("viewed"),
        F.max(F.coalesce(F.col("last_cart") >= F.col("first_view"), F.lit(False)))
        .alias("converted"))
    return (per_device.where("viewed").groupBy("log_date")
            .agg(F.count("*").alias("viewers"),
                 F.count(F.when(F.col("converted"), 1)).alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("viewers")))


def top_items_approx(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed items per day (ties by item id).

    Counts are exact: per-(day, item) view counts are combined map-side, so
    the ranking works on one row per viewed item and day.
    """
    views = item_popularity(spark, tables_dir).where(F.col("views") > 0)
    rank = F.row_number().over(Window.partitionBy("log_date").orderBy(F.desc("views"), "itemid"))
    return (views.withColumn("r", rank).where(F.col("r") <= k)
            .select("log_date", "itemid", F.col("views").cast("double").alias("views_estimate")))


def item_view_to_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views in the app against units sold, per day and product."""
    views = item_popularity(spark, tables_dir).select(
        F.col("log_date").alias("day"), F.col("itemid").cast("bigint").alias("sku_id"), "views")
    sid = F.col("sku_id").try_cast("bigint")
    units = (sale_detail_build(spark, tables_dir)
             .where(sid.isNotNull() & (sid.cast("string") == F.col("sku_id")))
             .groupBy(F.col("dt").alias("day"), sid.alias("sku_id"))
             .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units")))
    both = views.join(units, ["day", "sku_id"], "full")
    v = F.coalesce(F.col("views"), F.lit(0)).cast("bigint")
    u = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return both.select("day", "sku_id", v.alias("views"), u.alias("units"),
                       F.when(v > 0, u / v).alias("units_per_view"))


def device_user_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked accounts: connected components of devices and users joined by messages."""
    checkpoint_root(spark)
    v = F.col("v")
    msgs = parsed_messages(spark, tables_dir).where(v.isNotNull() & has_mid(v))
    pairs = msgs.select(F.concat(F.lit("m:"), J.field_text(v, "mid")).alias("m"),
                        F.concat(F.lit("u:"), J.nonempty_string_field(v, "uid")).alias("u")
                        ).distinct().checkpoint()
    nodes = (pairs.select(F.col("m").alias("node"))
             .unionByName(pairs.where(F.col("u").isNotNull()).select(F.col("u").alias("node")))
             .distinct())
    edges = pairs.where(F.col("u").isNotNull()).select(F.col("m").alias("src"),
                                                       F.col("u").alias("dst"))
    return connected_components(nodes, edges)


def log_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and top-level field: how many bodies carry it, by JSON type."""
    v = F.col("v")
    msgs = parsed_messages(spark, tables_dir).where(v.isNotNull())
    fields = msgs.select("msg_offset", route(v).alias("topic"),
                         F.explode(F.try_variant_get(v, "$", "map<string,variant>"))
                         .alias("field", "value"))
    kind = F.schema_of_variant(F.col("value"))
    # A row marks which of 64 neighbouring offsets have the field, so that copies count
    # once without a row for every message and field.
    mark = F.coalesce(F.expr("1L << CAST(msg_offset & 63 AS INT)"), F.lit(1))
    typed = (fields.groupBy("topic", "field", kind.alias("kind"), F.shiftright("msg_offset", 6).alias("neighbours"))
             .agg(F.bit_count(F.bit_or(mark)).alias("messages")))
    k = F.col("kind")
    number = k.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | k.startswith("DECIMAL")

    def messages(which: Column) -> Column:
        return F.sum(F.when(which, F.col("messages")).otherwise(0))

    return typed.groupBy("topic", "field").agg(
        F.sum("messages").alias("messages"),
        messages(k == "VOID").alias("nulls"),
        messages(k == "STRING").alias("strings"),
        messages(number).alias("numbers"),
        messages((k != "VOID") & (k != "STRING") & ~number).alias("others"))


def active_user_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: users who launched the app, and how many of them created an
    order with that (wall-clock) creation date."""
    active = (launches(spark, tables_dir)
              .where(F.col("uid").isNotNull() & (F.col("uid") != ""))
              .select("log_date", "uid").distinct())
    buyers = (parse_orders(spark, tables_dir)
              .select(F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"))
              .distinct().withColumn("bought", F.lit(True)))
    return (active.join(buyers, ["log_date", "uid"], "left").groupBy("log_date")
            .agg(F.count("*").alias("active_users"),
                 F.count(F.when(F.col("bought"), 1)).alias("buyers"))
            .withColumn("rate", F.col("buyers") / F.col("active_users")))
