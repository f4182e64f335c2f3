"""Exact duplicates by radix partitioning on the texts themselves.

Documents are split by their first characters; every part that still holds
several documents is split by the characters that follow, and so on, until a
part holds one document or all its texts have ended. Texts of one part are then
equal, without any digest. Each round reads a longer stretch than the one
before, so the number of rounds grows with the logarithm of the longest text,
and only documents that still have company take part in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import ascii_lower, packed, sized, stored, unpacked

#: Characters that the first round reads, and how much longer each next stretch is.
FIRST_STRETCH, GROWTH = 256, 32


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 first: int = FIRST_STRETCH, growth: int = GROWTH) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty. Adds ``keep_id`` (the largest key of the group), ``group_size``
    and ``kept``, true for one row of the group: the one with the largest key,
    and any one of those if rows repeat it. A null key is smaller than others.
    """
    return unpacked(_partitioned(docs, key, text, first, growth), "row", {
        "keep_id": F.col("keep_id"), "group_size": F.col("n"), "kept": F.col("kept")})


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the one row of each group of equal texts that :func:`exact_groups` keeps."""
    return _partitioned(docs, key, text, FIRST_STRETCH, GROWTH).where("kept").select("row.*")


def _partitioned(docs: DataFrame, key: str, text: str, first: int, growth: int) -> DataFrame:
    """Whole rows with ``n``, ``keep_id`` and ``kept`` of their group."""
    def stretch(start: int, width: int) -> Column:
        return ascii_lower(F.substring(F.col("row")[text], start + 1, width))

    rows = docs.select(packed(docs).alias("row")).withColumn("part", stretch(0, first))
    shared = stored(rows.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
                    .select("part", F.monotonically_increasing_id().alias("group")), "radix")
    shared = sized(shared, 4 * first + 16)
    done = [rows.join(shared, "part", "left_anti").select(
        "row", F.lit(1).cast("long").alias("n"), F.col("row")[key].alias("keep_id"),
        F.lit(True).alias("kept"))]
    open_rows = stored(rows.join(shared, "part").select(
        "row", "group", F.monotonically_increasing_id().alias("place")), "radix")
    start, width = first, first * growth
    while not open_rows.isEmpty():
        here = open_rows.withColumn("part", stretch(start, width))
        parts = stored(here.groupBy("group", "part").agg(
            F.count("*").alias("n"),
            F.max(F.struct(F.col("row")[key].alias("key"), "place")).alias("best"))
            .withColumn("next", F.monotonically_increasing_id()), "radix")
        split = stored(here.join(parts, ["group", "part"]).select(
            "row", "place", "n", "best", F.col("next").alias("group"),
            ((F.col("n") == 1) | (F.length("part") < width)).alias("ended")), "radix")
        done.append(split.where("ended").select(
            "row", "n", F.col("best.key").alias("keep_id"),
            (F.col("place") == F.col("best.place")).alias("kept")))
        open_rows = split.where("not ended").select("row", "group", "place")
        start, width = start + width, width * growth
    return reduce(DataFrame.unionByName, done)


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex digits."""
    return F.sha2(ascii_lower(text), 256)
