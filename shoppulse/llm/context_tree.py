"""How likely a text is, by context-tree weighting over its bytes.

Each byte is eight binary decisions. For every context, the last 0 to 5 bytes
of the text, a node counts how each decision went and estimates it as
Krichevsky and Trofimov do. A node mixes its own estimate with those of longer
contexts by how well either explains the training corpus, so all depths take
part. Contexts reach over word boundaries, which tells languages apart.

Documents are dealt into blocks of text. A block asks once for each byte in
context that occurs in it; Spark counts these, weighs the tree in parallel, one
group of subtrees a task, and sends the answers back to the blocks. Answers that
most blocks need go to every task instead. The tree grows with the corpus and is
never held in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import quoted, stored

#: Longest context in bytes.
DEPTH = 5
#: Contexts that agree in their last two bytes are weighed together; the levels above have at most 2^16 nodes each.
SPLIT, GROUPS = 2, 512
#: Bytes of text that make up a block; a longer text is a block of its own.
BLOCK_BYTES = 24 << 20
#: Rows whose words, and bytes whose contexts, a task holds at a time.
ROWS, BLOCK = 256, 1 << 19
#: How many of the most frequent training words and grams every task knows; others are joined.
FREQUENT, FREQUENT_GRAMS = 300_000, 1_000_000
#: What follows the last word of a text, and what stands before the first. No word contains white space.
END, START = b"\n", b"\r"
_U = np.uint64


def byte_stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, given as words, in a row, and where each text begins.

    A text is five times :data:`START`, its words with a space after each, and :data:`END`.
    """
    parts = [START * DEPTH + b" ".join([*words, b""]) + END for words in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(lengths) - lengths


def grams(stream: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of the stream: their position, and each byte below the five before it, packed in a number."""
    for at in range(DEPTH, len(stream), BLOCK):
        piece = stream[at - DEPTH:at + BLOCK]
        packed = np.zeros(len(piece) - DEPTH, _U)
        for i in range(DEPTH + 1):
            packed = packed << _U(8) | piece[i:i + len(packed)]
        yield at, packed


def _decisions(found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the eight decisions of each gram's last byte: those before it, as one number, and the bit decided."""
    byte = found & _U(255)
    for step in range(8):
        yield _U(1 << step) | byte >> _U(8 - step), byte >> _U(7 - step) & _U(1)


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of a one at each node, weight of that estimate, and log probability of all that passed the node.

    ``below`` is the log probability that longer contexts give; the deepest nodes have none.
    """
    one = (ones + 0.5) / (zeros + ones + 1)
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    if below is None:
        return one, np.ones(len(one)), own
    mixed = np.logaddexp(own, below) - np.log(2)
    return one, np.exp(own - np.log(2) - mixed), mixed


def weigh_subtrees(found: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Weigh the nodes from depth :data:`SPLIT` down of distinct grams that training texts have ``n`` times.

    Returns the chance of a one at each of the eight decisions of every gram,
    mixed over these depths, and the sums that the level above needs. Where
    training texts lack a context, its longest known ending answers; the chance
    is missing where even that is shorter than :data:`SPLIT`.
    """
    paths, bits = map(np.concatenate, zip(*_decisions(found), strict=True))
    node, asked = np.unique(np.tile(found >> _U(8) << _U(8), 8) | paths, return_inverse=True)
    every = np.tile(n, 8).astype(float)
    ones = np.bincount(asked, every * bits)
    zeros = np.bincount(asked, every) - ones
    levels, below = [], None
    for depth in range(DEPTH, SPLIT - 1, -1):
        one, own, mixed = _weigh(zeros, ones, below)
        node, up = np.unique(node & _U((1 << 8 * depth) - 1), return_inverse=True)
        levels.append((zeros + ones > 0, one, own, up))
        zeros, ones, below = (np.bincount(up, v) for v in (zeros, ones, mixed))
    settled, left, chance = np.zeros(len(node)), np.ones(len(node)), np.full(len(node), np.nan)
    for seen, one, own, up in reversed(levels):
        settled, left = settled[up], left[up]
        chance = np.where(seen, settled + left * one, chance[up])
        settled, left = settled + left * own * one, left * (1 - own)
    return chance[asked].reshape(8, -1), pd.DataFrame(
        {"last": node.astype(np.int64), "zeros": zeros, "ones": ones, "mixed": below})


class ShortContexts:
    """The top of the tree: contexts of no byte and of one byte."""

    def __init__(self, sums: pd.DataFrame):
        """``sums`` has what :func:`weigh_subtrees` returns for this level, added up over all subtrees."""
        last = sums["last"].to_numpy(np.int64)  # last byte and decisions
        zeros, ones, below = (np.bincount(last, sums[c], 1 << 16) for c in ("zeros", "ones", "mixed"))
        one, own, mixed = _weigh(zeros, ones, below)
        seen = zeros + ones > 0
        whole = [v.reshape(256, 256).sum(0) for v in (zeros, ones, np.where(seen, mixed, 0))]
        root, root_own, _ = (np.tile(v, 256) for v in _weigh(*whole))
        #: Chance of a one where no longer context is known; else what to add to that context's chance, and its weight.
        self.short = np.where(seen, root_own * root + (1 - root_own) * one, root)
        self.added = root_own * root + (1 - root_own) * own * one
        self.left = (1 - root_own) * (1 - own)

    def log10(self, found: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the others, given the chances of longer contexts."""
        total = np.zeros(len(found))
        for (path, bit), chance in zip(_decisions(found), chances, strict=True):
            last = (found >> _U(8) << _U(8) & _U(0xFFFF) | path).astype(np.int64)
            one = np.where(np.isnan(chance), self.short[last], self.added[last] + self.left[last] * chance)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return total


def score_block(texts: list[list[bytes]], known: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, given as its words, from those of all its grams, sorted in ``known``."""
    total = np.zeros(len(texts))
    stream, starts = byte_stream(texts)
    for at, block in grams(stream):
        cost, inside = np.zeros(len(block)), block & _U(255) != START[0]
        asked, place = np.unique(block[inside], return_inverse=True)  # looked up once each, and faster in order
        cost[inside] = costs[np.searchsorted(known, asked)][place]
        first, end = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(block))
        total[first:end] += np.add.reduceat(cost, np.maximum(starts[first:end] - at, 0))
    return total


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function by Stirling's series, moved up to where it is accurate."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(np.multiply.reduce([x + i for i in range(8)]))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the number of their ``block``."""
    first, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        yield batch.append_column("block", pa.array(first + ends // BLOCK_BYTES))
        size = int(ends[-1]) if len(ends) else size


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` of the whole corpus in column ``text``; each text ends with one :data:`END`."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter({END: len(batch)}) if len(batch) else Counter()
            for text in batch["text"]:
                found.update(_words(text))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Rows of ``counted`` with the largest ``n``, at most ``most``; of rows with about the same ``n`` all or none."""
    level = F.floor(F.log2(F.col("n") + 1) * 8)
    rows, least = 0, None
    for level_, n in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # under 600 rows
        rows += n
        if rows > most:
            break
        least = level_
    return counted.where(level >= least) if least is not None else counted.limit(0)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of all parts, sorted, and the sums of their counts."""
    found = np.concatenate([f for f, _ in parts])
    in_order = np.argsort(found)
    found = found[in_order]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    return found[first], np.add.reduceat(np.concatenate([n for _, n in parts])[in_order], first)


def count_grams(texts: DataFrame) -> DataFrame:
    """``block, gram, n``: every gram of a block and how often its rows with ``training`` have it.

    Where two tasks read parts of one block, a gram may come twice.
    """
    def block_rows(block: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        found, n = merged(parts)
        return pd.DataFrame({"block": block, "gram": found.view(np.int64), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, parts = None, []
        for batch in batches:
            for (block, training), rows in batch.groupby(["block", "training"]):
                if block != last and parts:
                    yield block_rows(last, parts)
                    parts = []
                last = block
                for at in range(0, len(rows), ROWS):
                    for _, piece in grams(byte_stream([_words(t) for t in rows["text"][at:at + ROWS]])[0]):
                        found, n = np.unique(piece[piece & _U(255) != START[0]], return_counts=True)
                        parts.append((found, n * training))
                    if sum(len(f) for f, _ in parts[1:]) > 2 * BLOCK:
                        parts = [merged(parts)]
        if parts:
            yield block_rows(last, parts)

    return texts.select("block", "training", "text").mapInPandas(count, "block long, gram long, n long")


def gram_costs(counted: DataFrame) -> DataFrame:
    """``gram, n, cost``: training count and log10 probability of the last byte of each gram of ``counted`` after the others.

    Only the sums for contexts of one byte, at most 2^16 rows, reach Spark's driver.
    """
    steps = [f"odds{i}" for i in range(8)]
    sums = ["zeros", "ones", "mixed"]

    def weigh(group: pd.DataFrame) -> pd.DataFrame:
        chances, above = weigh_subtrees(group["gram"].to_numpy().view(_U), group["n"].to_numpy())
        odds = np.log(chances / (1 - chances)).astype(np.float32)
        rows = pd.DataFrame({"gram": group["gram"].to_numpy(), "n": group["n"].to_numpy(), "last": -1}
                            | dict.fromkeys(sums, 0.0) | dict(zip(steps, odds, strict=True)))
        return pd.concat([rows, above.assign(gram=-1, n=0, **dict.fromkeys(steps, np.float32(np.nan)))])

    last_bytes = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    nodes = stored(counted.groupBy("gram").agg(F.sum("n").alias("n"))
                   .groupBy(F.pmod(F.hash(last_bytes), F.lit(GROUPS))).applyInPandas(
        weigh, "gram long, n long, last long, " + ", ".join(
            [*(f"{c} double" for c in sums), *(f"{c} float" for c in steps)])), "contexts")
    top = ShortContexts(nodes.where("last >= 0").groupBy("last").agg(*(F.sum(c).alias(c) for c in sums)).toPandas())

    def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["gram"].to_numpy()
            chances = 1 / (1 + np.exp(-batch[steps].to_numpy(float).T))
            yield pd.DataFrame({"gram": found, "n": batch["n"], "cost": top.log10(found.view(_U), chances)})

    return stored(nodes.where("gram >= 0").select("gram", "n", *steps).mapInPandas(
        cost, "gram long, n long, cost double"), "contexts")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                frequent: int = FREQUENT,
                frequent_grams: int = FREQUENT_GRAMS) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows where ``training`` holds.

    Texts are lower-cased in A-Z and read as words, then one end token; null
    counts as empty. Returns the key with ``n_bytes``, ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one smoothed word counts) and ``score`` (log10
    probability under the context tree). Without training rows all nodes are
    even odds.
    """
    spark = docs.sparkSession
    body = F.col(quoted(text)).alias("text")
    rows = docs.select(F.col(quoted(key)).alias("key"), F.octet_length(body).alias("n_bytes"), body,
                       F.coalesce(training, F.lit(False)).alias("training"),
                       F.monotonically_increasing_id().alias("row"))
    texts = stored(rows.mapInArrow(_numbered, rows.withColumn("block", F.lit(0).cast("long")).schema), "scores")
    vocabulary = stored(count_words(texts.where("training").select("text")), "words")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(vocabulary, frequent).toArrow()
    place = {w: i for i, w in enumerate(top["word"].to_pylist())}
    log_count = np.log10(np.r_[top["n"].to_numpy(), 0.0] + 1)  # the last place is for other words
    counted = stored(count_grams(texts), "contexts")
    costs = gram_costs(counted)
    usual = most_frequent(costs, frequent_grams).select("gram", "cost")
    shared = spark.sparkContext.broadcast((place, log_count, *(c.to_numpy() for c in usual.toArrow().columns)))
    asked = counted.select("block", "gram").join(F.broadcast(usual.select("gram")), "gram", "left_anti")
    answers = asked.join(costs.select("gram", "cost"), "gram").select("block", "gram", "cost")

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        place, log_count, known, costs = shared.value
        known, costs = np.r_[known, answers["gram"].to_numpy(np.int64)], np.r_[costs, answers["cost"].to_numpy(float)]
        in_order = np.argsort(known)  # grams have 48 bits, so none is negative
        known, costs = known[in_order].view(_U), costs[in_order]
        rows, rest_rows, rest_words, rest_n = [], [], [], []
        for at in range(0, len(block), ROWS):
            piece = block[at:at + ROWS]
            texts = [_words(t) for t in piece["text"]]
            for row, words, score in zip(piece["row"], texts, score_block(texts, known, costs), strict=True):
                tokens = [*words, END]
                at_top = np.fromiter(map(place.get, tokens, repeat(-1)), np.int64, len(tokens))
                rest = Counter(tokens[i] for i in np.flatnonzero(at_top < 0))
                rest_rows += repeat(row, len(rest))
                rest_words += rest
                rest_n += rest.values()
                rows.append((row, None, len(tokens), int((at_top >= 0).sum()), log_count[at_top].sum(), score))
        whole = pd.DataFrame(rows, columns=["row", "word", "n", "n_known", "counts", "score"])
        others = pd.DataFrame({"row": rest_rows, "word": rest_words, "n": rest_n, "n_known": 0, "counts": 0.0, "score": 0.0})
        return pd.concat([whole, others]) if rest_rows else whole

    parts = stored(texts.select("block", "row", "text").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "row long, word binary, n long, n_known long, counts double, score double"), "scores")
    rare = (parts.where("word is not null").join(vocabulary.withColumnRenamed("n", "count"), "word", "left")
            .groupBy("row").agg(
                F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
                F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_counts")))
    whole = parts.where("word is null").join(rare, "row", "left").join(texts.select("row", "key", "n_bytes"), "row")
    zero = F.lit(0)
    return whole.select(
        F.col("key").alias(key), F.coalesce("n_bytes", zero).cast("long").alias("n_bytes"), F.col("n").alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") + F.coalesce("rare_counts", zero)
         - F.col("n") * log10(total + distinct + 1)).alias("base_score"),
        "score")
