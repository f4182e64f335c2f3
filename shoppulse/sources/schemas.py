"""Explicit schemas of the raw inputs and of the tables the jobs keep."""

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, DecimalType)

APP_LOGS_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("recv_ms", LongType()),
    StructField("collector", StringType()),
    StructField("body", StringType()),
])

_NAME_VALUE = ArrayType(StructType([StructField("name", StringType()),
                                    StructField("value", StringType())]))

BINLOG_SCHEMA = StructType([
    StructField("entry_id", LongType()),
    StructField("log_file", StringType()),
    StructField("log_pos", LongType()),
    StructField("exec_ms", LongType()),
    StructField("entry_type", StringType()),
    StructField("db_name", StringType()),
    StructField("table_name", StringType()),
    StructField("event_type", StringType()),
    StructField("row_changes", ArrayType(StructType([StructField("before", _NAME_VALUE),
                                                     StructField("after", _NAME_VALUE)]))),
])

DAU_SCHEMA = StructType([StructField(c, StringType()) for c in
                         ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date",
                          "log_hour"]] + [StructField("ts", LongType())])

SEEN_SCHEMA = StructType([StructField("log_date", StringType()), StructField("mid", StringType())])

_ORDER_TEXT = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
               "order_status", "payment_way", "user_id", "img_url"]
_ORDER_TEXT2 = ["expire_time", "delivery_address", "create_time", "operate_time", "tracking_no",
                "parent_order_id", "out_trade_no", "trade_body", "create_date", "create_hour"]

ORDER_TABLE_SCHEMA = StructType(
    [StructField("entry_id", LongType()), StructField("row_no", IntegerType()),
     StructField("exec_ms", LongType())]
    + [StructField(c, StringType()) for c in _ORDER_TEXT]
    + [StructField("total_amount", DecimalType(16, 2))]
    + [StructField(c, StringType()) for c in _ORDER_TEXT2])
