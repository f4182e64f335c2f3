"""The database change feed: entries, row images and keyed current state.

An entry holds the changed rows of one statement; each row has a before- and
an after-image given as column name/value pairs. A redelivered entry repeats
its row exactly, so "latest change per key" picks need no dedup first; row
counts dedup narrow columns with ``distinct()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import plain_decimal
from shoppulse.operators.keyed import last_per_key
from shoppulse.sources.tables import binlog_entries

SHOP_DB = "shopdb"

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
USER_FIELDS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "head_img",
               "user_level", "birthday", "gender", "create_time", "operate_time"]
LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time"]


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binlog_entries(spark, tables_dir)


def subscribed(entry_df: DataFrame, pattern: str = r"shopdb\..*") -> DataFrame:
    """Row-change entries whose ``database.table`` matches ``pattern`` in
    full (a capture client's subscription filter)."""
    name = F.concat_ws(".", F.col("db_name"), F.col("table_name"))
    return entry_df.where((F.col("entry_type") == "ROWDATA") & name.rlike(f"^(?:{pattern})$"))


def has_duplicate_names(image: Column) -> Column:
    """Whether an image can't be read by name: a column name occurs twice or is null."""
    names = F.transform(image, lambda kv: kv["name"])
    return (F.size(F.array_distinct(names)) < F.size(names)) | F.exists(names, lambda n: n.isNull())


def as_map(image: Column) -> Column:
    """Name-to-value map of an image; null when a name occurs twice or is null."""
    return F.when(~has_duplicate_names(image), F.map_from_entries(image))


def table_changes(entry_df: DataFrame, table: str, event_types: list[str] | None = None,
                  db: str = SHOP_DB) -> DataFrame:
    """One row per changed row of ROWDATA entries on ``db.table``: entry_id,
    exec_ms, event_type, row_no (1-based) and both images."""
    cond = ((F.col("entry_type") == "ROWDATA") & (F.col("db_name") == db)
            & (F.col("table_name") == table))
    if event_types is not None:
        cond = cond & F.col("event_type").isin(*event_types)
    return (entry_df.where(cond)
            .select("entry_id", "exec_ms", "event_type",
                    F.posexplode("row_changes").alias("pos", "rc"))
            .select("entry_id", "exec_ms", "event_type",
                    (F.col("pos") + 1).cast("int").alias("row_no"),
                    F.col("rc.before").alias("before"), F.col("rc.after").alias("after")))


def image_fields(image: Column, fields: list[str]) -> list[Column]:
    m = as_map(image)
    return [F.element_at(m, F.lit(f)).alias(f) for f in fields]


def with_messages(entry_df: DataFrame) -> DataFrame:
    """entry_id and exec_ms of every entry, with ``messages``: the inserted order images as
    flat JSON, values as JSON strings or null. An unreadable image has a null message, and an
    entry that inserts no order has no messages."""
    inserts = ((F.col("entry_type") == "ROWDATA") & (F.col("db_name") == SHOP_DB)
               & (F.col("table_name") == "order_info") & (F.col("event_type") == "INSERT"))
    message = F.transform("row_changes", lambda change: F.to_json(as_map(change["after"])))
    return entry_df.select("entry_id", "exec_ms", F.when(inserts, message).alias("messages"))


def each_message(entry_df: DataFrame) -> DataFrame:
    """One row per message of :func:`with_messages`: entry_id, row_no, exec_ms and value."""
    return (entry_df.select("entry_id", "exec_ms", F.posexplode("messages").alias("pos", "value"))
            .where(F.col("value").isNotNull())
            .select("entry_id", (F.col("pos") + 1).cast("int").alias("row_no"), "exec_ms", "value"))


def relay_messages(entry_df: DataFrame) -> DataFrame:
    """Order-insert images as flat JSON messages (copies kept): entry_id, row_no, exec_ms and value."""
    return each_message(with_messages(entry_df))


def cdc_order_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per inserted order row, as the capture client publishes it."""
    return relay_messages(entries(spark, tables_dir)).drop("exec_ms").distinct()


def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, changed rows and redelivered copies per entry type, database,
    table and change type."""
    keys = ["entry_type", "db_name", "table_name", "event_type"]
    per_entry = (entries(spark, tables_dir)
                 .groupBy(*keys, "entry_id")
                 .agg(F.count("*").alias("copies"),
                      F.max(F.coalesce(F.size("row_changes"), F.lit(0))).alias("n")))
    return per_entry.groupBy(*keys).agg(
        F.count("*").alias("entries"),
        F.sum("n").cast("bigint").alias("changed_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"))


def _current_state(entry_df: DataFrame, table: str, fields: list[str]) -> DataFrame:
    """Latest change per id; deletes removed. Rows keep ``fields`` as text and
    ``applied_entry_id``."""
    changes = table_changes(entry_df, table, ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    typed = changes.select("entry_id", "row_no", "event_type", *image_fields(image, fields))
    typed = typed.where(F.col("id").isNotNull() & (F.col("id") != ""))
    latest = last_per_key(typed, ["id"], ["entry_id", "row_no"])
    return (latest.where(F.col("event_type") != "DELETE")
            .withColumnRenamed("entry_id", "applied_entry_id")
            .drop("row_no", "event_type"))


def user_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current user table: the latest insert or update of each user id,
    users whose latest change is a delete removed."""
    state = _current_state(entries(spark, tables_dir), "user_info", USER_FIELDS)
    return state.select(*USER_FIELDS, "applied_entry_id")


def order_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current order table after every insert, update and delete."""
    state = _current_state(entries(spark, tables_dir), "order_info", ORDER_FIELDS)
    return state.select("id", "user_id", "province_id", "order_status",
                        plain_decimal(F.col("total_amount")).alias("total_amount"),
                        "create_time", "operate_time", "tracking_no", "applied_entry_id")


def user_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user's profile with its validity interval.

    Each insert or update opens a version and closes the open one; a delete
    closes the open one. A version is closed by the next change of its id.
    """
    changes = table_changes(entries(spark, tables_dir), "user_info",
                            ["INSERT", "UPDATE", "DELETE"])
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    typed = (changes.select("entry_id", "row_no", "exec_ms", "event_type",
                            *image_fields(image, ["id", "user_level", "gender", "birthday",
                                                  "phone_num"]))
             .where(F.col("id").isNotNull() & (F.col("id") != ""))
             .distinct())
    order = Window.partitionBy("id").orderBy("entry_id", "row_no")
    typed = typed.withColumn("closed_at", F.lead("exec_ms").over(order))
    opened = typed.where(F.col("event_type") != "DELETE")
    version = F.row_number().over(Window.partitionBy("id").orderBy("entry_id", "row_no"))
    return opened.select("id", version.cast("int").alias("version"), "user_level", "gender",
                         "birthday", "phone_num", F.col("exec_ms").alias("valid_from_ms"),
                         F.col("closed_at").alias("valid_to_ms"),
                         F.col("closed_at").isNull().alias("is_current"))
