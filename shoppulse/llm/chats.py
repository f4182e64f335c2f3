"""Chat logs as training texts, one for each conversation in its longest form.

A chat service logs the whole conversation again after every turn, so most
logged conversations are the beginning of a longer one. Rolling hashes of the
turns so far name every beginning; a conversation whose whole hash is a
beginning of another is dropped, and what remains is rendered. Everything runs
on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import quoted, stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers; marker signs inside the text are set apart."""
    content = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", r"< |$1| >")
    return F.concat(F.lit(OPEN), F.coalesce(role, F.lit("unknown")), F.lit("\n"), content, F.lit(CLOSE))


def conversation_texts(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row ``key, n_turns, n_logged, text`` per conversation that no longer one begins with.

    Turns go by number, then role and text, nulls last; repeated rows of a
    conversation count once, and a null key is a conversation like others. Of
    conversations with the same turns the smallest key stays, and ``n_logged``
    tells how many there were. A null role renders as ``unknown`` and counts as
    different from that word.
    """
    in_order = Window.partitionBy("key").orderBy(*(F.asc_nulls_last(c) for c in ("turn", "role", "text")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = F.struct("turn", "role", "text")
    # Two hashes of 64 bits each; a turn's place is part of them, so their sum keeps the order.
    parts = [F.col("place"), F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    rows = (turns.select(F.col(quoted(key)).alias("key"), F.col(quoted(turn)).alias("turn"),
                         F.col(quoted(role)).alias("role"), F.col(quoted(text)).alias("text"))
            .withColumn("repeated", F.lag(now).over(in_order).eqNullSafe(now)).where("not repeated")
            .withColumn("place", F.row_number().over(in_order))
            .withColumn("last", F.lead("place").over(in_order).isNull())
            .withColumn("hash", F.bit_xor(F.xxhash64(*parts)).over(so_far))
            .withColumn("check", F.bit_xor(F.xxhash64(F.lit(1), *reversed(parts))).over(so_far)))
    rows = stored(rows.drop("repeated", "turn"), "chats")
    beginning = ["place", "hash", "check"]
    whole = (rows.where("last").groupBy(*beginning)
             .agg(F.min(F.struct(F.col("key").isNull(), "key")).alias("first"), F.count("*").alias("n_logged"))
             .join(rows.where("not last").select(*beginning).distinct(), beginning, "left_anti")
             .select(F.col("first.key").alias("kept"), "n_logged"))
    kept = rows.join(whole, F.col("key").eqNullSafe(F.col("kept")))
    said = F.sort_array(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("said"))))
    return kept.groupBy("key").agg(F.count("*").alias("n_turns"), F.first("n_logged").alias("n_logged"),
                                   F.array_join(said["said"], "\n").alias("rendered")).select(
        F.col("key").alias(key), "n_turns", "n_logged", F.col("rendered").alias("text"))
