"""All stored tables rebuilt in one run, checked, and published together or not at all.

A run writes its tables into a version folder of its own. Only when every check holds does
a marker in ``published/`` name that version, so readers see one whole run, and the last
good version stays when a check fails or the run stops.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.functions.times import utc_date
from shoppulse.operators.tables import names_in, read_note, read_partitioned, write_note
from shoppulse.plans.cdc import entries
from shoppulse.plans.devices import dau_backfill
from shoppulse.plans.logs import event_log_table, parse_startup_logs, parsed_messages, reject_reason
from shoppulse.plans.orders import order_images, parse_orders
from shoppulse.plans.sales import sale_detail_build
from shoppulse.session import scratch_path
from shoppulse.sources.tables import app_logs

#: Columns that tell the rows of each table apart.
KEYS = {"launches": ["msg_offset"], "events": ["msg_offset"], "active_devices": ["mid", "log_date"],
        "log_rejects": ["msg_offset"], "orders": ["id"], "order_rejects": ["entry_id", "row_no"],
        "sales": ["order_detail_id"]}
#: Tables that share the app's messages among them.
MESSAGE_TABLES = ("launches", "events", "log_rejects")


class CheckFailed(RuntimeError):
    """The tables of a run don't add up and were not published."""


def warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every table with its ``day`` (yyyy-MM-dd) beside its own columns."""
    def by(df: DataFrame, day: Column) -> DataFrame:
        return df.withColumn("day", day)

    unusable = parsed_messages(spark, tables_dir).select(
        "msg_offset", reject_reason(F.col("v")).alias("reason"), "body", utc_date(F.col("recv_ms")).alias("day"))
    images = order_images(entries(spark, tables_dir)).where("reason is not null")
    return {
        "launches": by(parse_startup_logs(spark, tables_dir), F.col("log_date")),
        "events": by(event_log_table(spark, tables_dir), F.col("log_date")),
        "active_devices": by(dau_backfill(spark, tables_dir), F.col("log_date")),
        "log_rejects": unusable.where("reason is not null").distinct(),
        "orders": by(parse_orders(spark, tables_dir), F.col("create_date")),
        "order_rejects": images.select("entry_id", "row_no", "id", "reason", utc_date(F.col("exec_ms")).alias("day")).distinct(),
        "sales": by(sale_detail_build(spark, tables_dir), F.col("dt")),
    }


def _rows_by_day(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.groupBy("day").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "day", "rows")
              for name, df in tables.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def check_tables(tables: dict[str, DataFrame], messages: DataFrame) -> None:
    """Raise :class:`CheckFailed` if a key comes twice or a message is lost or counted twice.

    ``messages`` are the raw ones, copies and all, with ``msg_offset`` and ``recv_ms``.
    """
    for name, df in tables.items():
        twice = df.groupBy(*KEYS[name]).agg(F.count("*").alias("n")).where("n > 1").limit(5).collect()
        if twice:
            raise CheckFailed(f"{name} has rows with the same key: {[r.asDict() for r in twice]}")
    got = _rows_by_day({n: tables[n] for n in MESSAGE_TABLES}).groupBy("day").agg(F.sum("rows").alias("got"))
    sent = (messages.select("msg_offset", utc_date(F.col("recv_ms")).alias("day")).distinct()
            .groupBy("day").agg(F.count("*").alias("sent")))
    both = got.withColumnRenamed("day", "got_day").join(sent, F.col("got_day").eqNullSafe(F.col("day")), "full")
    wrong = both.where("not (got <=> sent)").select(F.coalesce("day", "got_day").alias("day"), "sent", "got").collect()
    if wrong:
        raise CheckFailed(f"days whose messages don't add up: {[r.asDict() for r in wrong]}")


def build_warehouse(spark: SparkSession, tables_dir: str, output_path: str) -> str:
    """Write all tables by day under ``output_path``, check them and publish them.

    Returns the version, the name of their folder. One run at a time is assumed.
    """
    version = uuid.uuid4().hex
    root, written = os.path.join(output_path, "versions", version), {}
    for name, df in warehouse_tables(spark, tables_dir).items():
        # Spark deals a day over as many files as its size needs.
        df.hint("rebalance", "day").write.partitionBy("day").parquet(os.path.join(root, name))
        schema = StructType([f for f in df.schema if f.name != "day"]).add("day", "string")
        write_note(spark, os.path.join(root, f"{name}.json"), schema.json())
        written[name] = read_partitioned(spark, os.path.join(root, name), schema)
    check_tables(written, app_logs(spark, tables_dir))
    marks = os.path.join(output_path, "published")
    latest = names_in(spark, marks)[-1:]
    number = int(latest[0].split("-")[0]) + 1 if latest else 1
    write_note(spark, os.path.join(marks, f"{number:012d}-{version}"))
    return version


def published_table(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """A table of the latest published run; a reader that began earlier keeps its version."""
    marks = names_in(spark, os.path.join(output_path, "published"))
    if not marks:
        raise FileNotFoundError(f"nothing is published under {output_path}")
    path = os.path.join(output_path, "versions", marks[-1].split("-")[1], name)
    return read_partitioned(spark, path, StructType.fromJson(json.loads(read_note(spark, f"{path}.json"))))


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish all tables, and show how many rows each has per day."""
    output = scratch_path(spark, "warehouse")
    build_warehouse(spark, tables_dir, output)
    return _rows_by_day({name: published_table(spark, output, name) for name in KEYS})
