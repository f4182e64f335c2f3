"""A training mix in which each source has its wanted share of the words.

Words are summed per source, targets follow the sources' weights, and the ratio
of target to size is the source's repetition rate. Every document is taken
floor(rate) times, and once more with the remaining fraction as probability,
decided by a hash of the document, so that every run makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import WORD, packed, quoted, row_key, stored, unpacked

#: Weights that sources take in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
#: Words of the whole mix against words of the input, and the largest repetition rate.
TOTAL, MOST = 1.5, 2.0


def word_count(text: Column) -> Column:
    """Number of words of a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """Targets for ``sizes``, one row ``source, source_size`` per source.

    The mix of ``total`` times all words is shared by weight. A source gets at
    most ``most`` times its size; what it can't use goes to the others by their
    weights. Adds ``target`` and ``rate``; sources without words have rate one.
    The windows below run over one short row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # In this order, sources reach their caps one after the other as the level rises.
    fill = F.col("cap") / F.col("weight")
    before = Window.orderBy(fill, F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(total))
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    place = F.row_number().over(Window.orderBy(fill, F.col("source").asc_nulls_last()))
    levels = weighed.withColumn("fill", fill).withColumn("place", place).withColumn("level", left / weight_left)
    # The first source below its cap sets the level for all that follow, ties in order of their names.
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("place", "level"))).over(everything)
    target = F.coalesce(F.least(F.col("cap"), level["level"] * F.col("weight")), F.col("cap"))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))


def _planned(docs: DataFrame, key: str, source: str, text: str, seed: int, **shares) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with its ``size`` and ``copies`` and its source's ``plan``."""
    sizes = docs.groupBy(F.col(quoted(source)).alias("source")).agg(
        F.sum(word_count(F.col(quoted(text)))).alias("source_size"))
    plan = stored(source_targets(sizes, **shares), "mix").select(F.col("source").alias("name"), F.struct("*").alias("plan"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key(docs, key, text)), 11) / float(1 << 53)
    rows = docs.select(packed(docs).alias("row"), F.col(quoted(source)).alias("source"), draw.alias("draw"),
                       word_count(F.col(quoted(text))).alias("size"))
    rate = F.col("plan.rate")
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "plan", copies.cast("long").alias("copies"))


def with_copies(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                seed: int = 17, **shares) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Columns of these names are replaced, all others kept. Null is a source of its own and
    comes last. Rows that repeat key and text are taken equally often. ``shares`` go to
    :func:`source_targets`.
    """
    return unpacked(_planned(docs, key, source, text, seed, **shares), "row", {
        "size": F.col("size"), "source_size": F.col("plan.source_size"), "target": F.col("plan.target"),
        "copies": F.col("copies"), "taken": F.col("size") * F.col("copies")})


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        seed: int = 17, **shares) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the number of its ``copy``.

    That column replaces one of its name; all others are kept as they are.
    """
    taken = _planned(docs, key, source, text, seed, **shares).where("copies > 0")
    rows = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return unpacked(rows, "row", {"copy": F.col("copy")})
