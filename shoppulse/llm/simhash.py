"""Near duplicates by SimHash: fingerprints that differ in a few bits belong together.

Fingerprints that are close are found by joining a binary trie with itself:
pairs of trie nodes go down together, add up the bits in which their paths
differ and are dropped as soon as these exceed the budget. The first levels
deal node pairs out to tasks; below them each task walks its two subtries as
ranges of sorted arrays. A task reports a spanning forest of the links that it
finds, never all pairs of a dense group, and components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import free_name, quoted, row_key, sized, stored
from shoppulse.operators.graph import connected_components

#: Words of a shingle, and bits in which fingerprints of near duplicates may differ.
SHINGLE, MAX_BITS = 3, 2
#: Fingerprints that a subtrie holds on average.
SUBTRIE = 1 << 14
_BLOCK = 1 << 20
_ONES = np.array([[v >> b & 1 for b in range(8)] for v in range(256)])


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """64-bit SimHash of a whole text, lower-cased in A-Z.

    A bit is set if more than half of the shingles' XXH64 values (seed 42) have
    it. Shingles repeat as often as they occur; a text of fewer words is one
    shingle, and a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > size:
        parts = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), np.uint64,
                             len(words) - size + 1)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    if len(hashes) < 256:
        ones = np.unpackbits(columns, axis=1, bitorder="little").sum(0)
    else:
        ones = np.concatenate([np.bincount(c, minlength=256) @ _ONES for c in columns.T])
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little"), "little")


def simhash(text: Column, size: int = SHINGLE) -> Column:
    """:func:`fingerprint` of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64)
                            .view(np.int64))

    return prints(text)


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src, dst`` that connect all of ``prints`` at most ``max_bits`` bits apart.

    ``prints`` has distinct 64-bit numbers in column ``node``. Two of them are
    connected by the links exactly if a chain of close pairs connects them.
    """
    depth = max(1, ceil(log2(max(prints.count(), 1) / SUBTRIE)))
    flips = [sum(1 << b for b in bits) for n in range(max_bits + 1)
             for bits in combinations(range(depth), n)]
    own, other = F.col("own"), F.col("own").bitwiseXOR(F.col("flip"))
    dealt = prints.select(
        "node", F.shiftrightunsigned("node", 64 - depth).alias("own"),
        F.explode(F.array(*(F.lit(m).cast("long") for m in flips))).alias("flip")).select(
        "node", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        values = np.sort(group["node"].to_numpy().view(np.uint64))
        cut = len(values) if low == high else int(
            np.searchsorted(values >> np.uint64(64 - depth), np.uint64(high)))
        if low != high and cut in (0, len(values)):
            return pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)  # one side has no fingerprints
        forest = Forest(len(values))
        for a, b in close_pairs(values, cut, depth, (low ^ high).bit_count(), max_bits):
            forest.link(a, b)
        child, root = forest.edges()
        return pd.DataFrame({"src": values[child].view(np.int64), "dst": values[root].view(np.int64)})

    return dealt.groupBy("low", "high").applyInPandas(walk, "src long, dst long")


def close_pairs(values: np.ndarray, cut: int, depth: int, spent: int,
                budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted ``values`` that differ in at most ``budget`` bits.

    With ``cut`` at the end, one subtrie is joined with itself; otherwise the
    values before ``cut`` are joined with those after it. Both share ``depth``
    leading bits, apart from ``spent`` of them.
    """
    n = len(values)
    same = cut == n
    first = (0, n, 0, n) if same else (0, cut, cut, n)
    stack = [(depth, np.array([[*first, spent]], np.int64))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > _BLOCK:
            half = len(pairs) // 2
            stack += [(level, pairs[:half]), (level, pairs[half:])]
            continue
        a, a_end, b, b_end, bits = pairs.T
        small = ((a_end - a) * (b_end - b) <= 8) | (level == 64)
        if small.any():
            yield from _compare(values, pairs[small], budget)
            a, a_end, b, b_end, bits = pairs[~small].T
        if not len(a):
            continue
        if level not in ones:
            ones[level] = np.concatenate([[0], np.cumsum(
                values >> np.uint64(63 - level) & np.uint64(1), dtype=np.int32)])
        seen = ones[level]
        a_cut, b_cut = a_end - (seen[a_end] - seen[a]), b_end - (seen[b_end] - seen[b])
        own = (a == b) & (a_end == b_end)
        below = []
        for left, right, more in (((a, a_cut), (b, b_cut), 0), ((a_cut, a_end), (b_cut, b_end), 0),
                                  ((a, a_cut), (b_cut, b_end), 1), ((a_cut, a_end), (b, b_cut), 1)):
            keep = (left[0] < left[1]) & (right[0] < right[1]) & (bits + more <= budget)
            if more and left[0] is a_cut:
                keep &= ~own  # the mirror image of the pair before
            below.append(np.stack([*left, *right, bits + more], 1)[keep])
        stack.append((level + 1, np.concatenate(below)))


def _compare(values: np.ndarray, pairs: np.ndarray,
             budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare all values of small node pairs, or of nodes at the last bit, in blocks."""
    a, a_end, b, b_end, _ = pairs.T
    wide = b_end - b
    sizes = (a_end - a) * wide
    which = np.repeat(np.arange(len(a)), sizes)
    at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left, right = a[which] + at // wide[which], b[which] + at % wide[which]
    close = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= budget)
    if close.any():
        yield left[close], right[close]


class Forest:
    """Groups of linked numbers 0 to n-1, kept as the smallest number of each group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            if not apart.any():
                return
            np.minimum.at(self.root, high[apart], low[apart])
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return child, self.root[child]


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its key, fingerprint and component of near duplicates.

    ``fingerprint`` has 16 hex digits and ``component_id`` is the smallest key
    that a chain of links reaches; null keys count only where a component has
    no other. Null and empty texts share fingerprint zero.
    """
    rows = stored(docs.select(F.col(quoted(key)).alias("key"),
                              simhash(F.col(quoted(text)), size).alias("node")), "simhash")
    return _labelled(rows, max_bits).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def _labelled(rows: DataFrame, max_bits: int) -> DataFrame:
    """``rows`` with the ``component`` of their ``node`` and ``first``, the smallest key in it.

    Components are named by their smallest fingerprint, since keys may be null or repeated.
    """
    prints = stored(rows.groupBy("node").agg(F.min("key").alias("first")), "simhash")
    links = stored(close_links(prints.select("node"), max_bits), "simhash")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = stored(connected_components(linked, links).select("node", "component"), "simhash")
    whole = groups.join(prints, "node").groupBy("component").agg(F.min("first").alias("first"))
    moved = groups.join(whole, "component").select("node", "component", F.col("first").alias("whole_first"))
    named = stored(prints.join(moved, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        F.coalesce("whole_first", "first").alias("first")), "simhash")
    return rows.join(sized(named, 32), "node")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest key.

    Rows that repeat both the key and the text of the document that stays, stay too.
    All columns are kept as they are, whatever their names.
    """
    same = row_key(docs, key, text)
    rows = stored(docs.select(F.col(quoted(key)).alias("key"), same.alias("same"),
                              simhash(F.col(quoted(text)), size).alias("node")), "simhash")
    best = _labelled(rows, max_bits).groupBy("component").agg(
        F.min(F.struct(F.col("key").isNull(), "key", "same")).alias("best"))
    kept = free_name(docs, "kept_row")
    keep = stored(best.select(F.col("best.same").alias(kept)).distinct(), "simhash")
    return docs.join(sized(keep, 16), same == F.col(kept), "left_semi")
