"""Orders from the change feed: typed rows, rejects, lines and turnover.

Only inserts build the order table (GMV is the value of newly created
orders); an id inserted again in a later entry takes that image. Dates and
hours are the shop's wall-clock text from create_time, with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import mask_phone, plain_decimal, plain_integer
from shoppulse.functions.times import wall_clock_date, wall_clock_hour, wall_clock_valid
from shoppulse.operators.keyed import first_per_key, last_per_key
from shoppulse.plans import DEFAULT_DATE
from shoppulse.plans.cdc import (LINE_FIELDS, ORDER_FIELDS, entries, has_duplicate_names,
                                 image_fields, table_changes)
from shoppulse.sources.tables import base_province

ORDER_COLUMNS = [*ORDER_FIELDS, "create_date", "create_hour"]


def order_images(entry_df: DataFrame) -> DataFrame:
    """Order-insert images as text columns with entry_id, exec_ms, row_no and
    ``reason`` (null when accepted, else 'no_id' or 'bad_create_time')."""
    changes = table_changes(entry_df, "order_info", ["INSERT"])
    changes = changes.where(~has_duplicate_names(F.col("after")))
    typed = changes.select("entry_id", "exec_ms", "row_no",
                           *image_fields(F.col("after"), ORDER_FIELDS))
    return _with_reason(typed)


def relayed_images(messages: DataFrame) -> DataFrame:
    """The same from messages of the order topic: ``value`` is JSON text of an image with
    the entry it came from."""
    sent = F.from_json("value", "entry_id long, row_no int, exec_ms long, value string").alias("m")
    columns = F.from_json("m.value", "map<string,string>").alias("columns")
    rows = messages.select(sent).where("m.entry_id is not null").select("m.entry_id", "m.exec_ms", "m.row_no", columns)
    return _with_reason(rows.select("entry_id", "exec_ms", "row_no",
                                    *(F.col("columns")[f].alias(f) for f in ORDER_FIELDS)))


def _with_reason(typed: DataFrame) -> DataFrame:
    reason = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("no_id"))
              .when(~wall_clock_valid(F.col("create_time")), F.lit("bad_create_time")))
    return typed.withColumn("reason", reason)


def typed_orders(images: DataFrame) -> DataFrame:
    """Accepted images as order rows: decimal amount, masked phone, wall-clock
    date and hour. Keeps entry_id, row_no and exec_ms for keyed picks."""
    ok = images.where(F.col("reason").isNull())
    cols = []
    for f in ORDER_FIELDS:
        if f == "total_amount":
            cols.append(plain_decimal(F.col(f)).alias(f))
        elif f == "consignee_tel":
            cols.append(mask_phone(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    return ok.select("entry_id", "row_no", "exec_ms", *cols,
                     wall_clock_date(F.col("create_time")).alias("create_date"),
                     wall_clock_hour(F.col("create_time")).alias("create_hour"))


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per id: the image with the largest (entry_id, row_no)."""
    return last_per_key(orders, ["id"], ["entry_id", "row_no"])


def orders_with_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """parse_orders rows plus the winning entry's entry_id, row_no and exec_ms."""
    return latest_orders(typed_orders(order_images(entries(spark, tables_dir))))


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, masked order row per accepted order id."""
    return orders_with_entry(spark, tables_dir).select(*ORDER_COLUMNS)


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-insert images that cannot become orders, with the reason."""
    images = order_images(entries(spark, tables_dir))
    return (images.where(F.col("reason").isNotNull())
            .select("entry_id", "row_no", "id", "reason").distinct())


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines: the latest insert image of each line id."""
    changes = table_changes(entries(spark, tables_dir), "order_detail", ["INSERT"])
    changes = changes.where(~has_duplicate_names(F.col("after")))
    typed = (changes.select("entry_id", "row_no", *image_fields(F.col("after"), LINE_FIELDS))
             .where(F.col("id").isNotNull() & (F.col("id") != "")))
    latest = last_per_key(typed, ["id"], ["entry_id", "row_no"])
    return latest.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                         plain_decimal(F.col("order_price")).alias("order_price"),
                         plain_integer(F.col("sku_num")).alias("sku_num"),
                         "create_time", "entry_id")


def order_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order id of orders or lines with both amounts and their difference.

    Shows orders without lines, lines without orders (lines that name no order share a row)
    and amounts that differ. The lines' amount is null if any line lacks a price or number.
    """
    amount = F.col("order_price") * F.col("sku_num")
    lines = order_lines(spark, tables_dir).groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.when(F.count(amount) == F.count("*"), F.sum(amount)).cast("decimal(38,2)").alias("lines_amount"))
    known = parse_orders(spark, tables_dir).select(
        F.col("id").alias("order_id"), F.lit(True).alias("has_order"), "total_amount")
    both = known.join(lines, "order_id", "full")
    return both.select("order_id", F.coalesce("has_order", F.lit(False)).alias("has_order"), "total_amount",
                       F.coalesce("lines", F.lit(0)).alias("lines"), "lines_amount",
                       (F.col("total_amount") - F.col("lines_amount")).cast("decimal(38,2)").alias("difference"))


def _orders_on(spark: SparkSession, tables_dir: str, date: str) -> DataFrame:
    return parse_orders(spark, tables_dir).where(F.col("create_date") == F.lit(date))


def gmv_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """One row: the summed amount of orders created on ``date``; null when none."""
    return _orders_on(spark, tables_dir, date).agg(
        F.sum("total_amount").cast("double").alias("gmv"))


def gmv_hourly(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Summed order amounts per creation hour of ``date``."""
    return (_orders_on(spark, tables_dir, date).groupBy("create_hour")
            .agg(F.sum("total_amount").cast("double").alias("gmv")))


def gmv_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date: orders, null amounts, turnover and average amount."""
    return (parse_orders(spark, tables_dir).groupBy("create_date")
            .agg(F.count("*").alias("orders"),
                 F.count(F.when(F.col("total_amount").isNull(), 1)).alias("amount_nulls"),
                 F.sum("total_amount").cast("double").alias("gmv"),
                 (F.sum("total_amount").cast("double") / F.count("total_amount"))
                 .alias("avg_amount")))


def gmv_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and turnover per creation date and delivery province."""
    per = (parse_orders(spark, tables_dir).groupBy("create_date", "province_id")
           .agg(F.count("*").alias("orders"),
                F.sum("total_amount").cast("double").alias("gmv")))
    provinces = base_province(spark, tables_dir).select(
        F.col("id").cast("string").alias("province_id"), F.col("name").alias("province_name"))
    return (per.join(provinces, "province_id", "left")
            .select("create_date", "province_id", "province_name", "orders", "gmv"))


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date: orders, and how many were ever paid, cancelled,
    shipped (a status seen in any insert or update image) or deleted."""
    entry_df = entries(spark, tables_dir)
    changes = table_changes(entry_df, "order_info", ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    typed = changes.select("event_type", *image_fields(image, ["id", "order_status"]))
    upd = F.col("event_type") != "DELETE"
    flags = typed.groupBy("id").agg(
        *[F.max(upd & (F.col("order_status") == code)).alias(name)
          for name, code in (("paid", "1002"), ("cancelled", "1003"), ("shipped", "1004"))],
        F.max(F.col("event_type") == "DELETE").alias("deleted"))
    orders = parse_orders(spark, tables_dir).select("id", "create_date")
    joined = orders.join(flags, "id", "left")
    return joined.groupBy("create_date").agg(
        F.count("*").alias("orders"),
        *[F.count(F.when(F.col(c), 1)).alias(c)
          for c in ("paid", "cancelled", "shipped", "deleted")])


def _lost_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of orders that some change cancelled (status 1003) or deleted."""
    changes = table_changes(entries(spark, tables_dir), "order_info",
                            ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    typed = changes.select("event_type", *image_fields(image, ["id", "order_status"]))
    lost = (F.col("event_type") == "DELETE") | (F.col("order_status") == "1003")
    return typed.where(lost).select("id").distinct()


def net_gmv_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date: turnover of created orders, the part that was later
    cancelled or deleted, and what remains (null amounts add nothing)."""
    orders = parse_orders(spark, tables_dir).select("id", "create_date", "total_amount")
    lost = _lost_orders(spark, tables_dir).withColumn("lost", F.lit(True))
    flagged = orders.join(lost, "id", "left")
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(22,2)")
    return flagged.groupBy("create_date").agg(
        F.count("*").alias("orders"),
        F.count(F.when(F.col("lost"), 1)).alias("lost_orders"),
        F.sum(amount).cast("double").alias("gmv"),
        F.sum(F.when(F.col("lost"), amount).otherwise(0)).cast("double").alias("lost_gmv"),
        F.sum(F.when(F.col("lost"), 0).otherwise(amount)).cast("double").alias("net_gmv"))


def buyer_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date: orders with a buyer, distinct, first-time and repeat buyers."""
    orders = (parse_orders(spark, tables_dir)
              .where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
              .select("user_id", "create_date"))
    per_user_day = orders.groupBy("create_date", "user_id").agg(F.count("*").alias("n"))
    first_day = F.min("create_date").over(Window.partitionBy("user_id"))
    per_user_day = per_user_day.withColumn("first_date", first_day)
    return per_user_day.groupBy("create_date").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.count("*").alias("buyers"),
        F.count(F.when(F.col("first_date") == F.col("create_date"), 1)).alias("new_buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))


def payment_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation date: paid orders and their average and longest time from
    insert to the first update that set the status to paid (1002)."""
    entry_df = entries(spark, tables_dir)
    orders = orders_with_entry(spark, tables_dir).select(
        "id", "create_date", F.col("exec_ms").alias("insert_ms"))
    upd = table_changes(entry_df, "order_info", ["UPDATE"])
    after = image_fields(F.col("after"), ["id", "order_status"])
    before_status = image_fields(F.col("before"), ["order_status"])[0].alias("before_status")
    pays = (upd.select("entry_id", "row_no", "exec_ms", *after, before_status)
            .where((F.col("order_status") == "1002")
                   & ~F.coalesce(F.col("before_status") == "1002", F.lit(False))))
    first_pay = first_per_key(pays.select("id", "entry_id", "row_no", "exec_ms"), ["id"],
                              ["entry_id", "row_no"])
    paid = orders.join(first_pay, "id")
    latency = (F.col("exec_ms") - F.col("insert_ms")) / 1000.0
    return paid.groupBy("create_date").agg(
        F.count("*").alias("paid_orders"), F.avg(latency).alias("avg_latency_s"),
        F.max(latency).alias("max_latency_s"))


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per creation date: approximate 50th, 90th and 99th percentile amounts
    (rank error at most n / accuracy), each an actual amount of that day."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per_day = (parse_orders(spark, tables_dir).where(F.col("total_amount").isNotNull())
               .groupBy("create_date").agg(q.alias("q")))
    return per_day.select("create_date", F.col("q")[0].alias("p50"),
                          F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
