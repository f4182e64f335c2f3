"""Texts to token ids and back under a public vocabulary whose tokens end at words.

A text is cut into words as the vocabulary's file says. Every distinct word is first
cut greedily into its longest known pieces, which is nearly always what merging pairs
by rank gives too. That guess is then checked: it is right exactly if no merge crosses
the seam between two neighbouring pieces, and all seams of many words are checked at
once. Only words with a broken seam are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.common import quoted, with_added

#: Runs between ASCII white space. No token, special ones included, reaches across it.
_CHUNK = regex.compile(r"[^\x20\x09-\x0D]+")
#: Signs whose lower case, composition and class are the same in every version of Unicode.
_PLAIN = regex.compile(r"[\x09-\x0D -~\xA1-˿]*")
#: Characters of text that are cut together, and distinct words that a task remembers.
BLOCK_CHARS, REMEMBERED = 1 << 20, 600_000
#: Words of up to so many signs are merged in plain lists, longer ones with a queue.
SHORT = 64
_NEVER = np.int64(2**62)


def byte_signs() -> list[str]:
    """The sign that stands for each byte in the vocabulary: printable Latin-1 signs for
    themselves, the others numbered from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Merges:
    """The vocabulary's merges as arrays, with token ids as positions.

    ``made`` is the rank of the merge that makes a token, -1 for single signs; ``left``
    and ``right`` are the tokens it joins. A token is only made of earlier ones.
    """

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.ids, self.end = ids, end
        size = max(ids.values(), default=0) + 1
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for rank, (a, b) in enumerate(merges):
            i, a, b = ids[a + b], ids[a], ids[b]
            if self.made[i] >= 0 or max(self.made[a], self.made[b]) >= rank:
                raise ValueError("merges must make each token once, from tokens made before")
            self.made[i], self.left[i], self.right[i] = rank, a, b
        merged = np.flatnonzero(self.made >= 0)
        pairs = self.left[merged] << 32 | self.right[merged]
        self.ranks = dict(zip(pairs.tolist(), self.made[merged].tolist()))
        self.by_rank = [ids[a + b] for a, b in merges]
        order = np.argsort(pairs)
        self.keys = np.r_[pairs[order], _NEVER]
        self.key_ranks = np.r_[self.made[merged][order], _NEVER]
        whole = np.ones(size, bool)
        for i in merged[np.argsort(self.made[merged])]:  # halves come before the whole
            whole[i] = whole[self.left[i]] and whole[self.right[i]]
        whole[merged] &= self.seam_holds(self.left[merged], self.right[merged], self.made[merged])
        pieces = {s: i for s, i in ids.items() if whole[i]}
        self.last = {s.removesuffix(end): i for s, i in pieces.items() if s.endswith(end)}
        self.inner = {s: i for s, i in pieces.items() if not s.endswith(end)}
        self.longest = max(map(len, [*self.last, *self.inner]), default=1)

    def seam_holds(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart if they are neighbours.

        The signs of both are merged in order of rank. Going back in that order, the two
        symbols at the seam are compared at every stage: the seam breaks if their own
        merge comes before the merges that use either up. Only merges before rank
        ``until`` count, if given. Of equal merges the left one goes first.
        """
        holds = np.ones(len(a), bool)
        rows = np.arange(len(a))
        a, b = a.astype(np.int64), b.astype(np.int64)
        a_until = np.full(len(a), _NEVER) if until is None else until.copy()
        b_until = a_until.copy()
        while len(rows):
            key = a << 32 | b
            at = np.searchsorted(self.keys, key)
            rank = np.where(self.keys[at] == key, self.key_ranks[at], _NEVER)
            broken = (rank < a_until) & (rank <= b_until)
            holds[rows[broken]] = False
            a_made, b_made = self.made[a], self.made[b]
            go = ~broken & (np.maximum(a_made, b_made) >= 0)
            undo_a = a_made > b_made
            a_until, b_until = np.where(undo_a, a_made, a_until)[go], np.where(undo_a, b_until, b_made)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            rows = rows[go]
        return holds

    def guess(self, word: str) -> list[int]:
        """Longest known piece first, from left to right; empty if a sign is unknown."""
        out, at, size = [], 0, len(word)
        while at < size:
            if size - at <= self.longest and (found := self.last.get(word[at:])) is not None:
                out.append(found)
                break
            for stop in range(min(size - 1, at + self.longest), at, -1):
                if (found := self.inner.get(word[at:stop])) is not None:
                    out.append(found)
                    at = stop
                    break
            else:
                return []
        return out

    def merge(self, word: str) -> list[int]:
        """Merge the signs of one word pair by pair, lowest rank first; unknown signs go."""
        signs = [*word[:-1], word[-1] + self.end]
        symbols = [self.ids[s] for s in signs if s in self.ids]
        if len(symbols) > SHORT:
            return self._merge_long(symbols)
        rank_of, none = self.ranks.get, len(self.by_rank)
        ranks = [rank_of(a << 32 | b, none) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i:i + 2] = [self.by_rank[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] << 32 | symbols[i], none)
            if i < len(ranks):
                ranks[i] = rank_of(symbols[i] << 32 | symbols[i + 1], none)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a queue of pairs, so that time hardly grows faster than the word."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        waiting = [(self.ranks[p], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                   if (p := a << 32 | b) in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if symbols[i] < 0 or j < 0 or self.ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j], after[i] = self.by_rank[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] >= 0:
                    pair = symbols[at] << 32 | symbols[after[at]]
                    if pair in self.ranks:
                        heapq.heappush(waiting, (self.ranks[pair], at))
        return [s for s in symbols if s >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        out = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((t for tokens in out for t in tokens), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(out)), sizes)
        seam = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(flat[seam] << 32 | flat[seam + 1], return_inverse=True)
        broken = ~self.seam_holds(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        for i in {*word[seam[broken]].tolist(), *np.flatnonzero(sizes == 0).tolist()}:
            out[i] = self.merge(words[i])
        return out


class Encoder:
    """Cuts whole texts into token ids, remembering words it has met."""

    def __init__(self, file_text: str):
        from tokenizers import Tokenizer
        spec, library = json.loads(file_text), Tokenizer.from_str(file_text)
        model = spec["model"]
        self.merges = Merges(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                              for m in model["merges"]], model["end_of_word_suffix"])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.normal, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.signs = byte_signs()
        self.known: dict[str, bytes] = dict(self.special)
        self.unusual: dict[str, list[str]] = {}

    def cut(self, text: str) -> list[str]:
        """The words of a text. Words with unusual signs come after a zero sign, in the
        vocabulary's own signs; special tokens are words of their own."""
        if "<|" in text:
            pieces = self.cut_special.split(text)
            if len(pieces) > 1:
                return [w for p in pieces if p for w in ([p] if p in self.special else self.cut(p))]
        if _PLAIN.fullmatch(text):
            return self.words.findall(text.lower())
        out = []
        for run in _CHUNK.findall(text):
            if _PLAIN.fullmatch(run):
                out += self.words.findall(run.lower())
                continue
            if run not in self.unusual:
                self.unusual[run] = ["\0" + w for w, _ in self.split(self.normal(run))]
            out += self.unusual[run]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known = dict(self.special)
        if len(self.unusual) > REMEMBERED:
            self.unusual.clear()
        cut = [self.cut(t) for t in texts]
        new = list({w for words in cut for w in words if w not in self.known})
        signs = [w if w.isascii() and w[0] != "\0" else w[1:] if w[0] == "\0"
                 else "".join([self.signs[b] for b in w.encode()]) for w in new]
        self.known.update(zip(new, (array("I", ids).tobytes() for ids in self.merges.encode(signs))))
        return [np.frombuffer(b"".join([self.known[w] for w in words]), "<i4") for words in cut]


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Texts in blocks of about :data:`BLOCK_CHARS` characters; none is cut."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@lru_cache(maxsize=1)
def _encoder(file_text: str) -> Encoder:
    """One encoder for all tasks of a Python worker, with the words it has met."""
    return Encoder(file_text)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_ids(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Token ids of each whole text as ``array<int>``; a null or empty text has none.

    ``vocabulary`` is a tokenizer file, read by Spark's driver alone. Special tokens
    that a text spells out are recognised; none are added.
    """
    shared = spark.sparkContext.broadcast(_read(vocabulary))

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value)
        blocks = map(encoder.encode, _blocks(texts.fillna("").tolist()))
        return pd.Series([found for block in blocks for found in block], dtype=object)

    return ids(text)


class Decoder:
    """Token ids back to text: their pieces with a space between, which is how a
    vocabulary that names no decoder is read."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        if spec["decoder"] is not None:
            raise ValueError("only vocabularies without a decoder of their own can be read back")
        pieces = ({i: s for s, i in spec["model"]["vocab"].items()}
                  | {t["id"]: t["content"] for t in spec["added_tokens"]})
        if sorted(pieces) != list(range(len(pieces))):
            raise ValueError("the vocabulary's ids must run from 0 without a gap")
        self.pieces = [pieces[i] for i in range(len(pieces))]

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of some ids. Null counts as no ids; unknown ids are skipped."""
        if ids is None:
            return ""
        known = ids[(ids >= 0) & (ids < len(self.pieces))]
        return " ".join(map(self.pieces.__getitem__, known.tolist()))


@lru_cache(maxsize=1)
def _decoder(file_text: str) -> Decoder:
    return Decoder(file_text)


def token_text(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of token ids, see :meth:`Decoder.decode`."""
    shared = spark.sparkContext.broadcast(_read(vocabulary))

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        return pd.Series([_decoder(shared.value).decode(row) for row in batch], dtype=object)

    return text(ids)


def digests(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """``n_tokens`` of token ids, ``ids_sha256`` and ``text_sha256``, the SHA-256 of the ids
    as little-endian unsigned 32-bit numbers and of the text they decode to.

    One Python worker makes ids and digests in turn, so neither ids nor texts go back to
    the executor. Null counts as no ids.
    """
    shared = spark.sparkContext.broadcast(_read(vocabulary))

    @F.pandas_udf("n_tokens long, ids_sha256 string, text_sha256 string")
    def both(batch: pd.Series) -> pd.DataFrame:
        rows = ((0, b"", "") if ids is None else
                (len(ids), ids.astype("<u4").tobytes(), _decoder(shared.value).decode(ids)) for ids in batch)
        return pd.DataFrame([(n, sha256(packed).hexdigest(), sha256(text.encode()).hexdigest())
                             for n, packed, text in rows], columns=["n_tokens", "ids_sha256", "text_sha256"])

    return both(ids)


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``output``.

    A column of that name is replaced. Repeated rows, empty tables and other
    columns pass through.
    """
    return with_added(docs, {output: token_ids(docs.sparkSession, F.col(quoted(text)), vocabulary)})
