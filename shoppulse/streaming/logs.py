"""Streaming jobs over app messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.tables import (append_new_keys, merge_into_partitions, next_version,
                                        read_partitioned)
from shoppulse.plans.logs import (DAU_COLUMNS, EARLIEST_LAUNCH_ORDER, collected, event_rows,
                                  launch_rows, reject_reason, rejects, with_body)
from shoppulse.plans.merges import merge_launches
from shoppulse.sources.schemas import DAU_SCHEMA
from shoppulse.streaming.common import (AVAILABLE_NOW, DEFAULT_TRIGGER, app_log_stream,
                                        await_all, run_dirs, table_input, with_trigger)
from shoppulse.streaming.deliveries import first_deliveries


def run_log_collector(spark: SparkSession, input_path: str, output_path: str,
                      checkpoint_path: str, trigger: str = DEFAULT_TRIGGER,
                      max_files_per_trigger: int | None = None,
                      reasons: tuple[str, ...] = ("not_json",)) -> list[StreamingQuery]:
    """Stamp each message with its receive time, archive it as text by UTC
    day, route it to the startup or event topic, and quarantine messages
    with one of ``reasons``, by default bodies that are not JSON objects.

    Outputs under ``output_path``: ``archive/log_date=.../`` and
    ``topics/topic=.../`` (JSON lines, the same stamp in both) and
    ``quarantine/`` (msg_offset, reason, body). Each output is a file sink
    with its own checkpoint, so a restart neither loses nor repeats a
    message. Redelivered copies are dropped by msg_offset, however late
    they come; the state keeps which offsets came, as ranges.
    """
    src = with_body(app_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger))
    stamped = collected(src)
    reason = reject_reason(F.col("v"))
    bad = src.select("msg_offset", F.when(reason.isin(*reasons), reason).alias("reason"),
                     F.when(reason.isin(*reasons), F.col("body")).alias("body"))
    sinks = [(stamped, ["value"], "log_date", "text", "archive"), (stamped, ["value"], "topic", "text", "topics"),
             (bad, ["msg_offset", "body"], "reason", "json", "quarantine")]
    queries = []
    for rows, columns, part, fmt, name in sinks:
        once = first_deliveries(rows.select(*dict.fromkeys(["msg_offset", *columns, part])), "msg_offset").where(F.col(part).isNotNull())
        writer = (once.select(*columns, part).writeStream.format(fmt).outputMode("append").partitionBy(part)
                  .option("path", os.path.join(output_path, name))
                  .option("checkpointLocation", os.path.join(checkpoint_path, name)))
        queries.append(with_trigger(writer, trigger).start())
    return queries


def run_dau_stream(spark: SparkSession, input_path: str, output_path: str,
                   checkpoint_path: str, trigger: str = DEFAULT_TRIGGER,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert launches into the daily-active-device table, earliest launch
    per (mid, log_date) winning, with no lateness cut-off.

    Outputs under ``output_path``: ``dau/`` partitioned by log_date,
    ``seen/`` (the (log_date, mid) pairs already counted) and
    ``quarantine/batch_id=.../reason=.../`` for unusable messages. Each
    micro-batch rewrites only the dates it touches; replays of a batch
    (after a restart) leave the same tables.
    """
    dau_path = os.path.join(output_path, "dau")
    seen_path = os.path.join(output_path, "seen")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        msgs = with_body(batch)
        (rejects(msgs).write.mode("overwrite").partitionBy("reason")
         .json(os.path.join(output_path, "quarantine", f"batch_id={batch_id}")))
        # narrow typed rows, reused by the merge and the seen-set append
        launches = launch_rows(msgs).persist()
        merge_launches(launches, dau_path)
        append_new_keys(launches.select("log_date", "mid"), seen_path, "log_date",
                        ["log_date", "mid"])
        launches.unpersist()

    src = app_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    writer = (src.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def run_stream_daily_dedup(spark: SparkSession, input_path: str, output_path: str,
                           checkpoint_path: str, lateness: str = "2 hours",
                           trigger: str = DEFAULT_TRIGGER,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily device dedup with bounded state: one-day event-time windows per
    device keep the earliest launch, the watermark trails the newest launch
    by ``lateness``, and launches for days already closed are dropped (see
    ``numRowsDroppedByWatermark`` in the query progress). Changed rows are
    upserted into ``output_path`` partitioned by log_date."""
    src = launch_rows(with_body(app_log_stream(spark, input_path,
                                               max_files_per_trigger=max_files_per_trigger)))
    rest = [c for c in DAU_COLUMNS if c not in EARLIEST_LAUNCH_ORDER and c != "mid"]
    packed = F.struct(*[F.col(c) for c in (*EARLIEST_LAUNCH_ORDER, *rest)])
    earliest = (src.withColumn("event_time", F.timestamp_millis("ts"))
                .withWatermark("event_time", lateness)
                .groupBy(F.window("event_time", "1 day"), "mid")
                .agg(F.min(packed).alias("w"))
                .select("mid", *[F.col(f"w.{c}").alias(c) for c in DAU_COLUMNS if c != "mid"]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(batch.select(*DAU_COLUMNS), output_path, "log_date",
                              ["mid", "log_date"], EARLIEST_LAUNCH_ORDER, "first")

    writer = (earliest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def run_event_counts_windowed(spark: SparkSession, input_path: str, output_path: str,
                              checkpoint_path: str, window: str = "10 minutes",
                              trigger: str = DEFAULT_TRIGGER,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Event counts per event id in tumbling windows of receive time.

    No event is dropped for lateness, so a window's count can change until
    the end; each micro-batch upserts the window rows it changed into
    ``output_path`` (partitioned by the window's UTC day).
    """
    src = app_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    events = event_rows(with_body(src)).dropDuplicates(["msg_offset"])
    counts = (events.groupBy(F.window(F.timestamp_millis("ts"), window).alias("w"), "evid")
              .agg(F.count("*").alias("events"))
              .select(F.col("w.start").alias("window_start"), "evid", "events"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("window_start", "evid", "events",
                            F.lit(next_version(spark, output_path, "version")).cast("bigint").alias("version"),
                            F.date_format("window_start", "yyyy-MM-dd").alias("day"))
        merge_into_partitions(rows, output_path, "day", ["window_start", "evid"], ["version"],
                              "last")

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def log_collect_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the log collector over the app_logs table and read back the
    archived messages with their topic."""
    out, ckpt = run_dirs(spark, "log_collect")
    await_all(run_log_collector(spark, table_input(tables_dir, "app_logs"), out, ckpt,
                                AVAILABLE_NOW))
    return spark.read.text(os.path.join(out, "topics"))


def dau_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the app_logs table into the daily-active-device table and read it back."""
    out, ckpt = run_dirs(spark, "dau_stream")
    await_all(run_dau_stream(spark, table_input(tables_dir, "app_logs"), out, ckpt,
                             AVAILABLE_NOW))
    return read_partitioned(spark, os.path.join(out, "dau"), DAU_SCHEMA).select(*DAU_COLUMNS)


def stream_daily_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bounded-state daily dedup over the app_logs table and read
    back its table."""
    out, ckpt = run_dirs(spark, "daily_dedup")
    table = os.path.join(out, "dau")
    await_all(run_stream_daily_dedup(spark, table_input(tables_dir, "app_logs"), table, ckpt,
                                     trigger=AVAILABLE_NOW))
    return read_partitioned(spark, table, DAU_SCHEMA).select(*DAU_COLUMNS)


def stream_event_counts_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the windowed event counts over the app_logs table and read them back."""
    out, ckpt = run_dirs(spark, "event_windows")
    table = os.path.join(out, "counts")
    await_all(run_event_counts_windowed(spark, table_input(tables_dir, "app_logs"), table, ckpt,
                                        trigger=AVAILABLE_NOW))
    schema = "window_start timestamp, evid string, events bigint, version bigint, day string"
    return spark.read.schema(schema).parquet(table).select("window_start", "evid", "events")
