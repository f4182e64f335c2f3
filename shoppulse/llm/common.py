"""Helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import scratch_path

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Largest table, in bytes, that is sent whole to every task.
BROADCAST_BYTES = 64 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps then see the same rows however often a lost executor makes
    Spark run them again, and Spark plans joins from the size of the files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for broadcast if all its rows fit in :data:`BROADCAST_BYTES`.

    Beyond that it comes back unmarked and Spark shuffles both sides of the
    join. ``df`` should be a stored table, since its rows are counted here.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def packed(df: DataFrame) -> Column:
    """The whole row as one struct, so its columns can't clash with working columns."""
    return F.struct(*(F.col(quoted(c)) for c in df.columns))


def unpacked(df: DataFrame, row: str, added: dict[str, Column] | None = None) -> DataFrame:
    """The columns of struct ``row`` and then ``added``, which replace columns of their name."""
    added = added or {}
    taken = {c.lower() for c in added}
    kept = [F.col(row)[f].alias(f) for f in df.schema[row].dataType.names if f.lower() not in taken]
    return df.select(*kept, *(c.alias(n) for n, c in added.items()))


def with_added(df: DataFrame, added: dict[str, Column]) -> DataFrame:
    """``df`` with ``added`` at its end; columns of their names are replaced."""
    taken = {c.lower() for c in added}
    return df.select(*(F.col(quoted(c)) for c in df.columns if c.lower() not in taken),
                     *(c.alias(n) for n, c in added.items()))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def fold(key: Column, parts: int) -> Column:
    """``crc32`` of the key as text, modulo ``parts``: a stable split into folds.

    A null key falls into the fold of the empty text.
    """
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts


def row_key(df: DataFrame, *columns: str) -> Column:
    """A 64-bit key of the given columns: rows that agree in all of them share it.

    It finds a row again where its own id may be null or repeated.
    """
    return F.xxhash64(*(F.col(quoted(c)).cast("string") for c in columns),
                      *(F.col(quoted(c)).isNull() for c in columns))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def quoted(name: str) -> str:
    """``name`` as Spark reads it in an expression, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"
