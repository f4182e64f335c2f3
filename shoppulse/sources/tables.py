"""Batch readers for the shop's raw tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or
a folder of files). Readers return the table unchanged; callers select the
columns they need, so Parquet reads only those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

APP_LOGS = "app_logs"
BINLOG = "binlog_entries"
SKU_INFO = "sku_info"
PROVINCES = "base_province"
SEARCH_REQUESTS = "search_requests"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages as the collector received them: msg_offset, recv_ms, collector, body."""
    return read_table(spark, tables_dir, APP_LOGS)


def binlog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed entries in feed order."""
    return read_table(spark, tables_dir, BINLOG)


def sku_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SKU_INFO)


def base_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROVINCES)


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEARCH_REQUESTS)
