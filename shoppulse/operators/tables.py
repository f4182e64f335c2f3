"""Keyed merges into partitioned Parquet tables.

Parquet has no MERGE, so a merge rewrites the partitions a batch touches:
read those partitions, union the batch, keep one row per key, and write the
result to a staging folder of its own. Spark's dynamic partition overwrite
then swaps the staged partitions into the table. If a run stops during the
swap, the next merge into the table takes the staged rows in as further updates: rows that the swap lost come back, newer rows still win, and
merging a batch again yields the same table. Appends
to a growing key set stage the new rows the same way and move the staged files
into the table. One writer per table is assumed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.operators.keyed import first_per_key, last_per_key
from shoppulse.session import scratch_path

_DONE = "_STAGED"
_MERGED = "_MERGED"
_PARTS = "_PARTS"
_NAMES = "_NAMES"
#: Hash buckets of the index from keys to partitions.
INDEX_BUCKETS = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Fs:
    """The Hadoop file system behind a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def delete(self, p: str) -> None:
        if self.exists(p):
            self.fs.delete(self.path(p), True)

    def move(self, src: str, dst: str) -> None:
        self.fs.mkdirs(self.path(os.path.dirname(dst)))
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream reads before its first file is there."""
    fs = _Fs(spark, path)
    fs.fs.mkdirs(fs.path(path))


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    _Fs(spark, path).write_text(path, text)


def read_note(spark: SparkSession, path: str) -> str:
    return _Fs(spark, path).read_text(path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    return sorted(n for n in _Fs(spark, path).children(path) if not n.startswith("."))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has data folders or files at ``path``."""
    return any(not n.startswith(("_", ".")) for n in _Fs(spark, path).children(path))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder the calling job created in this run."""
    _Fs(spark, path).delete(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back, so that
    later steps don't compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def next_version(spark: SparkSession, table_path: str, column: str) -> int:
    """A number above all in ``column`` of a table: what is merged later counts as newer,
    also after a stream starts over and counts its batches from 0 again."""
    if not table_exists(spark, table_path):
        return 0
    top = spark.read.schema(f"{column} bigint").parquet(table_path).agg(F.max(column)).first()[0]
    return 0 if top is None else top + 1


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with an explicit schema, so partition
    columns keep their declared types (dates stay text)."""
    return spark.read.schema(schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, part_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` by ``part_col``, replacing only the partitions it contains."""
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))


def _partition_dir(part_col: str, value) -> str:
    return f"{part_col}={_NULL_PARTITION if value is None else value}"


def _install(spark: SparkSession, staging: str, table_path: str, part_col: str,
             schema: StructType) -> list:
    """Replace the table's touched partitions with the staged rows and return their values.

    Spark's dynamic partition overwrite swaps in every staged partition; a
    touched partition left without rows (all its keys moved away) is
    overwritten with an empty write.
    """
    fs = _Fs(spark, table_path)
    rows = os.path.join(staging, "rows")
    staged = spark.read.schema(schema).parquet(rows)
    write_partitioned(staged, table_path, part_col)
    staged_names = set(fs.read_text(os.path.join(staging, _NAMES)).splitlines())
    empty = spark.createDataFrame([], StructType([f for f in schema.fields
                                                  if f.name != part_col]))
    parts = [p for p in fs.read_text(os.path.join(staging, _PARTS)).splitlines() if p]
    for part in parts:
        if part not in staged_names and fs.exists(os.path.join(table_path, part)):
            empty.write.mode("overwrite").parquet(os.path.join(table_path, part))
    return [p.split("=", 1)[1] for p in parts]


def _staging_root(table_path: str) -> str:
    """The folder beside a table in which all its merges stage their rows."""
    return table_path.rstrip("/") + "_staging"


def _interrupted(fs: _Fs, table_path: str) -> list[str]:
    """Complete staging folders that earlier runs left before their swap ended."""
    root = _staging_root(table_path)
    runs = [os.path.join(root, n) for n in sorted(fs.children(root))]
    return [r for r in runs if fs.exists(os.path.join(r, _DONE))
            and not fs.exists(os.path.join(r, _MERGED))]


def _with_staged(updates: DataFrame, staged: list[str]) -> DataFrame:
    for run in staged:
        rows = read_partitioned(updates.sparkSession, os.path.join(run, "rows"), updates.schema)
        updates = updates.unionByName(rows)
    return updates


def _bucketed(df: DataFrame, keys: Sequence[str], part_col: str) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*keys), F.lit(INDEX_BUCKETS)).cast("int")
    return df.select(*keys, F.col(part_col).alias("held_in"), bucket.alias("key_bucket"))


def _partitions_of(batch: DataFrame, table_path: str, part_col: str, keys: Sequence[str]) -> set:
    """Partitions that hold or once held the keys of ``batch``, whose own are noted as well.

    The index has a row per key and partition in hash buckets of the keys. It is written
    before the table changes, so it may name a partition too many but never one too few.
    A table without an index gets one from its key columns.
    """
    spark = batch.sparkSession
    index = table_path.rstrip("/") + "_index"
    rows = _bucketed(batch, keys, part_col)
    if not table_exists(spark, index):
        rows = rows.unionByName(_bucketed(read_partitioned(spark, table_path, batch.schema), keys, part_col))
    names = [*keys, "held_in", "key_bucket"]
    append_new_keys(rows, index, "key_bucket", names)
    return {r[0] for r in _index_rows(batch, index, keys, part_col).select("held_in").distinct().collect()}


def _index_rows(batch: DataFrame, index: str, keys: Sequence[str], part_col: str) -> DataFrame:
    """Index rows of the keys of ``batch``, from their buckets alone."""
    wanted = _bucketed(batch, keys, part_col)
    buckets = [r[0] for r in wanted.select("key_bucket").distinct().collect()]
    held = read_partitioned(batch.sparkSession, index, wanted.schema).where(F.col("key_bucket").isin(buckets))
    return held.join(wanted.select(*keys).distinct(), list(keys), "left_semi")


def merge_into_partitions(updates: DataFrame, table_path: str, part_col: str,
                          keys: Sequence[str], order: Sequence[str], keep: str,
                          moved_keys: bool = False,
                          journal_path: str | None = None) -> list:
    """Merge ``updates`` into the table at ``table_path`` and return the
    partition values rewritten.

    For each key the row with the smallest (``keep='first'``) or largest
    (``keep='last'``) ``order`` tuple among the table and the batch wins.
    With ``moved_keys`` a key may change partition (an order re-inserted with
    another date): partitions holding the batch's keys are rewritten too,
    found from an index beside the table, of which only the buckets of the
    batch's keys are read. With
    ``journal_path`` the values are also noted in that file before the table
    changes, and those in files beside it, which interrupted runs left, are
    returned as well: a repeated batch still knows what it had touched.
    """
    spark = updates.sparkSession
    fs = _Fs(spark, table_path)
    columns = updates.columns
    schema = updates.schema
    left = _interrupted(fs, table_path)
    updates = _with_staged(updates, left)
    noted: set = set()
    if journal_path:
        beside = os.path.dirname(journal_path)
        for name in fs.children(beside):
            noted |= set(fs.read_text(os.path.join(beside, name)).splitlines())
    staging = os.path.join(_staging_root(table_path), uuid.uuid4().hex)
    pick = first_per_key if keep == "first" else last_per_key
    if not table_exists(spark, table_path):
        # Nothing to re-read: write the batch's winners straight into the
        # table. A retry after a partial write takes the merge path below,
        # which picks the same winners.
        write_partitioned(pick(updates, keys, order), table_path, part_col)
        return [r[0] for r in updates.select(part_col).distinct().collect()]
    batch = pick(updates, keys, order)
    touched = {r[0] for r in updates.select(part_col).distinct().collect()}
    if moved_keys:
        touched |= _partitions_of(batch, table_path, part_col, keys)
    merged = batch
    if touched:
        cond = F.col(part_col).isin([v for v in touched if v is not None])
        if None in touched:
            cond = cond | F.col(part_col).isNull()
        current = read_partitioned(spark, table_path, schema).where(cond).select(*columns)
        merged = pick(current.unionByName(batch), keys, order)
    rows = os.path.join(staging, "rows")
    merged.write.partitionBy(part_col).parquet(rows)
    if journal_path:
        fs.write_text(journal_path, "\n".join(str(v) for v in touched if v is not None))
    fs.write_text(os.path.join(staging, _PARTS),
                  "\n".join(_partition_dir(part_col, v) for v in touched))
    fs.write_text(os.path.join(staging, _NAMES),
                  "\n".join(n for n in fs.children(rows) if n.startswith(f"{part_col}=")))
    fs.write_text(os.path.join(staging, _DONE), "")
    parts = _install(spark, staging, table_path, part_col, schema)
    fs.delete(staging)
    for run in left:
        fs.write_text(os.path.join(run, _MERGED), "")
    return sorted(noted | set(parts))


def append_new_keys(updates: DataFrame, table_path: str, part_col: str,
                    keys: Sequence[str]) -> None:
    """Append rows whose key is not yet in the table (a set that only grows).

    New rows are staged first, then their files are moved into the table's
    partitions. What a run that stopped in between had staged is looked up
    again with the new rows, so every key is appended once.
    """
    spark = updates.sparkSession
    fs = _Fs(spark, table_path)
    updates = updates.select(*keys)
    left = _interrupted(fs, table_path)
    updates = _with_staged(updates, left)
    if not table_exists(spark, table_path):
        # A new table: its partitions are written whole; a retry after a
        # partial write appends only the keys still missing.
        write_partitioned(updates.select(*keys).distinct(), table_path, part_col)
        return
    touched = [r[0] for r in updates.select(part_col).distinct().collect()]
    current = (read_partitioned(spark, table_path, updates.select(*keys).schema)
               .where(F.col(part_col).isin(touched)))
    staging = os.path.join(_staging_root(table_path), uuid.uuid4().hex)
    (updates.select(*keys).distinct().join(current, list(keys), "left_anti")
     .write.partitionBy(part_col).parquet(os.path.join(staging, "rows")))
    fs.write_text(os.path.join(staging, _DONE), "")
    rows = os.path.join(staging, "rows")
    for part in fs.children(rows):
        if part.startswith(f"{part_col}="):
            for name in fs.children(os.path.join(rows, part)):
                if not name.startswith(("_", ".")):
                    fs.move(os.path.join(rows, part, name), os.path.join(table_path, part, name))
    fs.delete(staging)
    for run in left:
        fs.write_text(os.path.join(run, _MERGED), "")
