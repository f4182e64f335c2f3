"""Iterative graph algorithms on DataFrames.

Both loops write their working set as Parquet under the session's checkpoint
folder and read it back, so a lost executor recomputes at most one round,
plans stay small and Spark's size estimates restart from the file sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.tables import remove_own_path
from shoppulse.session import scratch_path


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction; an edge with a null end links nothing). Alternates two steps
    until the edges no longer change: every node hands its larger neighbours
    to the smallest node it knows, then every node hands its smaller
    neighbours to the smallest of them. Edges end as one star per component
    around its smallest node, and a chain of n nodes takes about log n rounds.
    Returns ``node, component, size``.
    """
    spark = nodes.sparkSession
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct())
    links, state, path = _written(links, scratch_path(spark, "links"))
    while True:
        new, new_state, new_path = _written(_small_star(_large_star(links)),
                                            scratch_path(spark, "links"))
        remove_own_path(spark, path)
        links, path = new, new_path
        if new_state == state:
            break
        state = new_state
    labels = (nodes.select("node").distinct()
              .join(links.select(F.col("high").alias("node"), "low"), "node", "left")
              .select("node", F.coalesce("low", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def _written(links: DataFrame, path: str):
    """The links read back from Parquet, with a fingerprint of their set."""
    links.write.parquet(path)
    stored = links.sparkSession.read.parquet(path)
    key = F.xxhash64("high", "low")
    state = stored.agg(F.count("*"), F.bit_xor(key),
                       F.sum(key.cast("decimal(38,0)"))).first()
    return stored, tuple(state), path


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("at"), F.col("low").alias("to")).unionByName(
        links.select(F.col("low").alias("at"), F.col("high").alias("to")))
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    return (both.join(least, "at").where(F.col("to") > F.col("at"))
            .select(F.col("to").alias("high"), F.least("at", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             rounds_per_checkpoint: int = 20) -> DataFrame:
    """PageRank of a weighted directed graph given as ``src, dst, weight``.

    Pages without outgoing weight spread their rank evenly over all pages.
    That spread goes through one extra "spill" node: dangling pages send
    ``damping`` times their rank to it, and it hands its rank on to every
    page equally in the next round. The fixed point is the usual PageRank,
    and a round is a single join and one aggregation (a zero self edge keeps
    pages without inflow). Power iteration runs until the L1 change between
    checkpoints drops below ``tol``, or no longer shrinks because double
    precision is exhausted. Returns ``page, rank``.
    """
    spark = edges.sparkSession
    # Adaptive re-planning costs more than it saves on a loop of tiny stages
    # over a bounded page graph; it is restored on the way out.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _pagerank(_stored(edges), damping, tol, rounds_per_checkpoint)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "rank")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _pagerank(edges: DataFrame, damping: float, tol: float,
              rounds_per_checkpoint: int) -> DataFrame:
    pages = (edges.select(F.col("src").cast("string").alias("page"))
             .unionByName(edges.select(F.col("dst").cast("string").alias("page"))).distinct())
    out_w = edges.groupBy(F.col("src").cast("string").alias("page")).agg(
        F.sum("weight").alias("out_w"))
    pages = _stored(pages.join(out_w, "page", "left")
                    .select("page", F.col("out_w").isNull().alias("dangling")))
    n = pages.count()
    if n == 0:
        return pages.select("page", F.lit(0.0).alias("rank"))
    spill = F.lit(None).cast("string")
    real = (edges.select(F.col("src").cast("string").alias("page"),
                         F.col("dst").cast("string").alias("dst"), "weight")
            .join(out_w, "page")
            .select("page", "dst", (damping * F.col("weight") / F.col("out_w")).alias("c")))
    to_spill = pages.where("dangling").select("page", spill.alias("dst"),
                                              F.lit(damping).alias("c"))
    from_spill = pages.select(spill.alias("page"), F.col("page").alias("dst"),
                              F.lit(1.0 / n).alias("c"))
    selves = pages.select("page", F.col("page").alias("dst"), F.lit(0.0).alias("c"))
    trans = _stored(real.unionByName(to_spill).unionByName(from_spill).unionByName(selves))
    teleport = (1.0 - damping) / n
    ranks = _stored(pages.select("page", F.lit(1.0 / n).alias("rank"))
                    .unionByName(pages.agg(spill.alias("page"), F.lit(0.0).alias("rank"))))
    trans = trans.withColumnRenamed("page", "src")
    last = float("inf")
    while True:
        prev = ranks
        for _ in range(rounds_per_checkpoint):
            flow = (ranks.join(trans, F.col("page").eqNullSafe(F.col("src")))
                    .groupBy(F.col("dst").alias("page"))
                    .agg(F.sum(F.col("rank") * F.col("c")).alias("flow")))
            ranks = flow.select("page", (F.col("flow") + F.when(F.col("page").isNotNull(),
                                                                 teleport).otherwise(0.0))
                                .alias("rank"))
        ranks = _stored(ranks)
        change = (ranks.alias("a").join(prev.alias("b"),
                                        F.col("a.page").eqNullSafe(F.col("b.page")))
                  .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
        if change < tol or change >= last:
            break
        last = change
    out_type = edges.schema["src"].dataType
    return (ranks.where(F.col("page").isNotNull())
            .select(F.col("page").cast(out_type).alias("page"), "rank"))
