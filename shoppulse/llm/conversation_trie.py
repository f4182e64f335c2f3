"""The tree of all beginnings of conversations that are rebuilt from stored turns.

A rebuilt conversation opens with the first turns of another one and goes on with its
own. No rebuilt text is ever made: a sequence of turns has a fingerprint, a sum of turn
hashes times powers of a base, and the fingerprint of two sequences one after the other
follows from theirs. So every beginning of a rebuilt conversation is computed from
running sums over the stored turns, and equal beginnings are found by grouping.

Equality doesn't rest on hashes. Each beginning keeps its last turn and the beginning
before it; all beginnings in a group must agree in both, and turns that share a hash
must share role and text. Otherwise everything is hashed anew under another seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import count, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import quoted, stored

#: Three primes below 2^31 with a base each: products fit 64 bits, fingerprints have 93.
FIELDS = ((2147483647, 1103515245), (2147483629, 1664525), (2147483587, 214013))
#: Most turns that a conversation takes over.
HEAD = 8


def _power(exponent: Column, prime: int, base: int) -> Column:
    """``base`` to the ``exponent``, below 2^31, by the squares that its bits call for."""
    squares = [pow(base, 1 << bit, prime) for bit in range(31)]
    factors = [F.when(F.getbit(exponent.cast("long"), F.lit(bit)) == 1, F.lit(s)).otherwise(F.lit(1)).cast("long")
               for bit, s in enumerate(squares)]
    return reduce(lambda a, b: a * b % prime, factors)


def _joined(head: Column, n_head: Column, own: Column, before: Column, skipped: Column) -> Column:
    """Fingerprint of ``n_head`` first turns and a run of another conversation's turns.

    ``own`` and ``before`` are that conversation's fingerprints up to the run's end and
    start, ``skipped`` the turns before the run. The run moves from place ``skipped`` to
    ``n_head``, at most :data:`HEAD` places back.
    """
    parts = []
    for k, (prime, base) in enumerate(FIELDS):
        back = F.element_at(F.array(*(F.lit(pow(base, -i, prime)) for i in range(HEAD + 1))),
                            (skipped - n_head + 1).cast("int")).cast("long")
        parts.append((head[k] + F.pmod(own[k] - before[k], F.lit(prime)) * back) % prime)
    return F.array(*parts)


def _said(turns: DataFrame, role: str, text: str, seed: int, *others: Column) -> DataFrame:
    """``others``, role and text, empty where null, and ``mark``, the hashes of both."""
    said = turns.select(*others, F.coalesce(F.col(quoted(role)), F.lit("")).alias("role"),
                        F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    return said.withColumn("mark", F.array(*(F.pmod(F.xxhash64(F.lit(seed + k), "role", "text"), F.lit(prime))
                                             for k, (prime, _) in enumerate(FIELDS))))


def _stored_turns(said: DataFrame) -> DataFrame:
    """``key, place, mark, upto, before, n_bytes``: turns in order, without their texts.

    ``upto`` and ``before`` are the conversation's fingerprints with and without the turn.
    """
    in_order = Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = said.select("key", "mark", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.row_number().over(in_order).alias("place"))
    terms = F.array(*(F.col("mark")[k] * _power(F.col("place"), *field) % field[0] for k, field in enumerate(FIELDS)))
    so_far = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.array(*(F.sum(F.col("terms")[k]).over(so_far) % prime for k, (prime, _) in enumerate(FIELDS)))
    before = F.array(*(F.pmod(F.col("upto")[k] - F.col("terms")[k], F.lit(prime)) for k, (prime, _) in enumerate(FIELDS)))
    return stored(placed.withColumn("terms", terms).withColumn("upto", upto)
                  .select("key", "place", "mark", "upto", before.alias("before"), "n_bytes"), "turns")


def _beginnings(turns: DataFrame, heads: Column, base: Column) -> DataFrame:
    """One row per rebuilt conversation and beginning: ``key, depth, print, parent, mark,
    n_bytes, ends``. A beginning of depth 0 has no turn."""
    first = F.when(F.col("place") <= HEAD, F.struct("place", "upto", "before", "mark", "n_bytes"))
    whole = stored(turns.groupBy("key").agg(F.max("place").alias("n_turns"),
                                            F.sort_array(F.collect_list(first)).alias("opening")), "openings")
    other = whole.select(F.col("key").alias("base"), F.col("opening").alias("taken"))
    plans = (whole.withColumn("base", base).withColumn("skipped", heads.cast("int")).join(other, "base", "left")
             .withColumn("taken", F.slice(F.coalesce("taken", F.array()), F.lit(1), F.col("skipped"))))
    at_skip = F.when((F.col("skipped") > 0) & (F.col("n_turns") > F.col("skipped")),
                     F.col("opening")[F.col("skipped") - 1]["upto"])
    zero = F.array(*(F.lit(0).cast("long") for _ in FIELDS))
    plans = plans.select(
        "key", "skipped", "taken", F.size("taken").alias("n_head"), F.coalesce(at_skip, zero).alias("skip"),
        F.coalesce(F.try_element_at("taken", F.lit(-1))["upto"], zero).alias("head"),
        (F.size("taken") + F.greatest(F.col("n_turns") - F.col("skipped"), F.lit(0))).alias("length"))
    plans = stored(plans, "plans")
    none = F.lit(None)
    root = F.struct(F.lit(0).alias("place"), zero.alias("upto"), none.cast("array<bigint>").alias("before"),
                    none.cast("array<bigint>").alias("mark"), F.lit(0).cast("long").alias("n_bytes"))
    opening = plans.select("key", "length", F.explode(F.concat(F.array(root), "taken")).alias("t")).select(
        "key", F.col("t.place").alias("depth"), F.col("t.upto").alias("print"), F.col("t.before").alias("parent"),
        "t.mark", "t.n_bytes", "length")
    run = [F.col("skip"), F.col("skipped")]
    own = turns.join(plans.drop("taken"), "key").where("place > skipped").select(
        "key", (F.col("n_head") + F.col("place") - F.col("skipped")).alias("depth"),
        _joined(F.col("head"), F.col("n_head"), F.col("upto"), *run).alias("print"),
        _joined(F.col("head"), F.col("n_head"), F.col("before"), *run).alias("parent"), "mark", "n_bytes", "length")
    return opening.unionByName(own).select("*", (F.col("depth") == F.col("length")).alias("ends")).drop("length")


def _all_equal(said: DataFrame, nodes: DataFrame) -> bool:
    """Whether equal marks stand for equal turns, and equal fingerprints for equal beginnings."""
    turns = said.select("mark", "role", "text").distinct()
    return (turns.groupBy("mark").count().where("count > 1").isEmpty()
            and nodes.groupBy("depth", "print").count().where("count > 1").isEmpty())


def _below(nodes: DataFrame) -> DataFrame:
    """``conv, depth, leaves, saved``: sums over the subtree of each node.

    Nodes with the same smallest member follow each other downwards, so the tree falls
    into one path per member. Sums of whole paths are passed up by pointer doubling:
    after k rounds a path has the sums of all paths less than 2^k steps below it.
    """
    paths = stored(nodes.groupBy("conv").agg(
        F.sum("leaf").alias("leaves"), F.sum("saves").alias("saved"),
        F.min(F.struct("depth", "parent_conv")).alias("top"))
        .select("conv", "leaves", "saved", F.col("top.parent_conv").alias("up"), (F.col("top.depth") - 1).alias("at")), "paths")
    totals = paths.select("conv", "up", "leaves", "saved")
    while not totals.where("up is not null").isEmpty():
        sent = totals.where("up is not null").groupBy(F.col("up").alias("conv")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = totals.where("up is not null").select(F.col("conv").alias("up"), F.col("up").alias("next"))
        totals = stored(totals.join(sent, "conv", "left").join(further, "up", "left").select(
            "conv", F.col("next").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "totals")
    hanging = (paths.where("up is not null").select("conv", "up", "at").join(totals.drop("up"), "conv")
               .groupBy(F.col("up").alias("conv"), F.col("at").alias("depth"))
               .agg(F.sum("leaves").alias("leaf"), F.sum("saved").alias("saves")))
    upwards = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return (nodes.select("conv", "depth", "leaf", "saves").unionByName(hanging).groupBy("conv", "depth")
            .agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves"))
            .select("conv", "depth", F.sum("leaf").over(upwards).alias("leaves"), F.sum("saves").over(upwards).alias("saved")))


def _digests(ends: DataFrame) -> DataFrame:
    """``conv, depth, digest``: SHA-256 of the ids that end at a node, joined in order.

    Ids are sorted over many tasks, which join those of a batch; a node's digest then
    runs over its pieces, never holding more than a batch of them.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for node, rows in groupby(zip(batch["conv"], batch["depth"], batch["key"]), key=lambda r: r[:2]):
                ids = [r[2] for r in rows]
                found.append((*node, ids[0], ",".join(map(str, ids))))
            yield pd.DataFrame(found, columns=["conv", "depth", "start", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["conv"], batch["depth"], batch["ids"]):
                if (conv, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), sha256(ids.encode())
            yield pd.DataFrame(done, columns=["conv", "depth", "digest"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv", "depth", "digest"])

    in_order = ends.repartitionByRange("conv", "depth", "key").sortWithinPartitions("conv", "depth", "key")
    joined = in_order.mapInPandas(pieces, "conv long, depth int, start long, ids string")
    return (joined.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "start")
            .mapInPandas(digest, "conv long, depth int, digest string"))


def prefix_tree(turns: DataFrame, heads: Column, base: Column, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``base`` and ``heads`` are expressions over column ``key``, an integer that is never
    null: conversation ``key`` is rebuilt as the first ``heads`` turns (0 to 8) of
    conversation ``base``, or fewer if it has fewer or doesn't exist, and its own turns
    after its first ``heads``. Turns go by number, nulls first, then role and text;
    repeated rows are turns of their own. Null roles and texts count as empty.

    Columns: ``conv_id``, the smallest member; ``depth`` in turns; ``parent_conv_id``;
    ``n_convs`` members, ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens``, the bytes that storing shared turns once saves below it, and
    ``ends_sha256`` of the ids that end here. An empty table gives no rows.
    """
    for seed in count(step=len(FIELDS)):
        said = _said(turns, role, text, seed, F.col(quoted(key)).alias("key"), F.col(quoted(turn)).alias("turn"))
        rows = stored(_beginnings(_stored_turns(said), heads, base), "beginnings")
        nodes = stored(rows.groupBy("depth", "print", "parent", "mark").agg(
            F.min("key").alias("conv"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes")), "nodes")
        if _all_equal(said, nodes):
            break
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"),
                         F.col("conv").alias("parent_conv"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(
        F.count("*").alias("n_children"))
    saves = (F.col("n_convs") - 1) * F.col("n_bytes")
    nodes = stored(nodes.join(above, ["depth", "parent"], "left").join(children, ["depth", "print"], "left").select(
        "conv", "depth", "print", "parent_conv", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), saves.alias("saves")), "tree")
    ends = rows.where("ends").select("key", "depth", "print").join(nodes.select("depth", "print", "conv"), ["depth", "print"])
    return (nodes.join(_below(nodes), ["conv", "depth"]).join(_digests(ends.select("conv", "depth", "key")), ["conv", "depth"], "left")
            .select(F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                    F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
