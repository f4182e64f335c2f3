"""Stream sources, triggers and run-to-completion helpers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoppulse.session import scratch_path
from shoppulse.sources.schemas import APP_LOGS_SCHEMA, BINLOG_SCHEMA

# Micro-batch interval of the long-running jobs.
DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available_now"


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` as a stream with an explicit schema, oldest first.

    JSON-lines input that fails to decode arrives with a null key and is
    skipped by the jobs rather than stopping them.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def app_log_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, APP_LOGS_SCHEMA, fmt, max_files_per_trigger)


def binlog_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, BINLOG_SCHEMA, fmt, max_files_per_trigger)


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``available_now`` drains what is there and stops; anything else is a
    processing-time interval such as '5 seconds'."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def table_input(tables_dir: str, name: str) -> str:
    """Stream path of a table stored as ``<name>.parquet`` (file or folder)."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return path if os.path.isdir(path) else os.path.join(tables_dir, f"{name}*.parquet")


def run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run."""
    root = scratch_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")
