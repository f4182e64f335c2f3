"""Token counts under a public sub-word vocabulary, without running its library.

The vocabulary merges neighbouring symbols, best-ranked pair first. Many
pre-tokens are merged at once: they lie end to end in one flat array of symbol
ids, and in every round each pre-token merges its lowest-ranked pair. What
remains at the end is counted, so no token strings are ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
_NONE = np.int64(2**62)


class MergeTable:
    """The pairs that a vocabulary merges, as sorted arrays.

    ``pieces`` are (text, score) in any order; a higher score merges first.
    Symbols are numbers: pieces first, then characters that only occur alone.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        ids = {p: i for i, (p, _) in enumerate(pieces)}
        rank = {p: r for r, (p, _) in enumerate(sorted(pieces, key=lambda x: -x[1]))}
        self.known = {p: i for p, i in ids.items() if len(p) == 1}
        parts = dict(self.known)
        for piece in ids:  # characters that occur inside pieces but are none themselves
            for char in piece:
                parts.setdefault(char, len(ids) + len(parts))
        self.char_ids = parts
        symbols = ids | parts
        rows, early = [], set()
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in symbols and right in symbols:
                    rows.append((symbols[left] << 32 | symbols[right], rank[piece], i))
                early |= {ids[x] for x in (left, right) if x in ids and rank[x] > rank[piece]}
        table = np.array(sorted(rows) or [(-1, 0, 0)], np.int64)
        self.keys, self.ranks, self.merged = table[:, 0].copy(), table[:, 1].copy(), table[:, 2]
        #: Pieces inside a better-ranked piece: one merge of theirs may open a better pair.
        self.early = np.zeros(len(ids) + 1, bool)
        self.early[list(early)] = True
        self.by_rank = np.array([ids[p] for p in rank] or [0], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a huge number where the vocabulary has no such piece."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token. A symbol outside the vocabulary costs its UTF-8 bytes."""
        out = np.zeros(len(words), np.int64)
        other = 1 << 31  # characters outside the vocabulary, which never merge
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = "".join(words)
        codes = np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), np.uint32)
        chars, back = np.unique(codes, return_inverse=True)
        symbol = np.array([self.char_ids.get(chr(c), other) for c in chars] or [0], np.int64)[back]
        lone = np.array([1 if chr(c) in self.known else _utf8_len(int(c)) for c in chars]
                        or [0], np.int64)[back]
        word = np.repeat(np.arange(len(words)), lengths)
        while len(symbol):
            pair = np.full(len(symbol), _NONE)
            inside = np.flatnonzero(word[1:] == word[:-1])
            pair[inside] = self.rank_of(symbol[inside], symbol[inside + 1])
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(pair, first)
            sizes = np.diff(np.r_[first, len(word)])
            over = best == _NONE
            if over.any():  # these pre-tokens are finished: count them and let them go
                done = np.repeat(over, sizes)
                out += np.bincount(word[done], lone[done], len(words)).astype(np.int64)
                symbol, lone, word, pair = symbol[~done], lone[~done], word[~done], pair[~done]
                best, sizes = best[~over], sizes[~over]
                if not len(symbol):
                    break
            hit = np.flatnonzero(pair == np.repeat(best, sizes))
            hit = self._apart(hit, word, pair)
            symbol[hit] = self.by_rank[pair[hit]]
            lone[hit] = 1
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            symbol, lone, word = symbol[keep], lone[keep], word[keep]
        return out

    def _apart(self, hit: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The hits that merge in one round: every second one of those that overlap.

        Where the merge may open a better-ranked pair, only a pre-token's first.
        """
        run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
        offset = np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))
        hit = hit[offset % 2 == 0]
        first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
        return hit[first | ~self.early[self.by_rank[pair[hit]]]]


def _utf8_len(code: int) -> int:
    return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a sentencepiece BPE model."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def split_pretokens(text: str) -> list[str]:
    """Cut a text where no piece reaches across: before the spaces that follow a word."""
    if not text:
        return []
    text = SPACE + text.replace(" ", SPACE)
    words = text.split(SPACE)
    out, spaces = [], 0
    for w in words[1:]:
        spaces += 1
        if w:
            out.append(SPACE * spaces + w)
            spaces = 0
    if spaces:
        out.append(SPACE * spaces)
    return out


def count_tokens(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Number of tokens of each whole text; a null or empty text has none.

    ``model_path`` is read by Spark's driver alone; the vocabulary, whose size
    doesn't depend on the data, goes to the tasks.
    """
    pieces = read_pieces(model_path)
    if any(SPACE in p.lstrip(SPACE) for p, _ in pieces):
        raise ValueError("the vocabulary has pieces that span words")
    shared = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = MergeTable(shared.value)
        for texts in batches:
            yield pd.Series(_count_texts(table, texts))

    return tokens(text)


def _count_texts(table: MergeTable, texts: pd.Series) -> np.ndarray:
    ids: dict[str, int] = {}
    owner, which = [], []
    for words in map(split_pretokens, texts.fillna("")):
        owner.append(len(words))
        which.append(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64,
                                 len(words)))
    if not ids:
        return np.zeros(len(texts), np.int64)
    each = table.count(list(ids))[np.concatenate(which)]
    return np.bincount(np.repeat(np.arange(len(texts)), owner), each,
                       len(texts)).astype(np.int64)


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``output``.

    A column of that name is replaced. Empty tables, repeated rows and other
    columns pass through.
    """
    count = count_tokens(docs.sparkSession, F.col(text), model_path)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != output.lower()]
    return docs.select(*kept, count.alias(output))
