"""Language of a text: the character model that needs the fewest bits per character wins.

One interpolated Kneser-Ney model of four characters is learned per language.
All languages share sorted arrays of 64-bit n-gram hashes, each with one column
of log probabilities per language, so a text looks every n-gram up once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import quoted, with_added

#: Most labelled texts that models are learned from; a tenth of them calibrates the scores.
MAX_LABELLED = 10_000
ORDER, DISCOUNT = 4, 0.75
#: Share of rightly named calibration texts that a score must not reject.
ACCEPTED = 0.995
UNKNOWN = "und"
#: From here on a score is trusted, however well the calibration texts did.
CLEAR = 0.99
_LETTER = regex.compile(r"\p{L}")


def _letters_only() -> np.ndarray:
    """For each 16-bit code: the lower-case letter, or a space for all other characters."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(1 << 16)],
                    np.uint64)


_FOLDED = _letters_only()


def ngrams(text: str) -> np.ndarray:
    """Hashes of the four characters that end at each character of a whole text.

    A hash holds 16 bits of each character. Runs of other characters than
    letters count as one space, and the text begins after spaces.
    """
    whole = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    far = whole > 0xFFFF
    codes = _FOLDED[np.where(far, 32, whole)]
    for code in np.unique(whole[far]).tolist():
        if chr(code).isalpha():  # folded into the private-use range, which holds no letters
            codes[whole == code] = 0xE000 + ord(chr(code).lower()) % 6400
    codes = np.concatenate([np.full(ORDER - 1, 32, np.uint64), codes, [np.uint64(32)]])
    space = codes == 32
    codes = codes[np.r_[np.ones(ORDER - 1, bool), ~(space[ORDER - 1:] & space[ORDER - 2:-1])]]
    out = codes[ORDER - 1:]
    for back in range(1, ORDER):
        out = out | codes[ORDER - 1 - back:len(codes) - back] << np.uint64(16 * back)
    return out


class _Table:
    """Sorted keys with a row of values for each; the last row serves missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float = 0.0):
        self.keys = keys
        self.values = np.vstack([values, np.full((1, values.shape[1]), missing)]).astype(np.float32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))


class LanguageModels:
    """Models of all languages, learned from ``counts`` of n-gram hashes per language."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.sharpness, self.least = 20.0, 0.0
        if not counts:
            return
        by_order: list[list] = [[] for _ in range(ORDER)]
        for name in self.languages:
            keys, n = counts[name]
            for order in range(ORDER, 0, -1):
                by_order[order - 1].append((keys, n.astype(float)))
                # Lower orders count in how many different n-grams they end, not how often they occur.
                keys, n = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
        self.tables, self.backoff = [], []
        letters = len(np.unique(np.concatenate([k for k, _ in by_order[0]]))) + 1
        below = np.full((1, len(counts)), 1 / letters)
        for order, parts in enumerate(by_order, 1):
            union = np.unique(np.concatenate([k for k, _ in parts]))
            contexts = np.unique(union >> np.uint64(16))
            own, spare = np.zeros((len(union), len(parts))), np.ones((len(contexts), len(parts)))
            for i, (keys, n) in enumerate(parts):
                context = np.searchsorted(contexts, keys >> np.uint64(16))
                total = np.bincount(context, n, len(contexts))
                kinds = np.bincount(context, minlength=len(contexts))
                own[np.searchsorted(union, keys), i] = np.maximum(n - DISCOUNT, 0) / total[context]
                spare[total > 0, i] = (DISCOUNT * kinds / np.maximum(total, 1))[total > 0]
            if order > 1:
                suffix = union & np.uint64((1 << 16 * (order - 1)) - 1)
                lower = np.exp(self.tables[-1].values[self.tables[-1].find(suffix)])
            else:
                lower = below
            p = own + spare[np.searchsorted(contexts, union >> np.uint64(16))] * lower
            self.tables.append(_Table(union, np.log(p)))
            self.backoff.append(_Table(contexts, np.log(spare)))
        self.unseen = float(np.log(1 / letters))

    def cross_entropy(self, text: str) -> np.ndarray:
        """Nats per character under each language's model."""
        keys = ngrams(text)
        total, count = np.zeros(len(self.languages)), len(keys)
        for order in range(ORDER, 0, -1):
            table = self.tables[order - 1]
            at = table.find(keys)
            known = at < len(table.keys)
            total += table.values[at[known]].sum(0, dtype=float)
            keys = keys[~known]
            if not len(keys):
                break
            back = self.backoff[order - 1]
            total += back.values[back.find(keys >> np.uint64(16))].sum(0, dtype=float)
            keys = keys & np.uint64((1 << 16 * (order - 1)) - 1)
        else:
            total += len(keys) * self.unseen
        return -total / count

    def calibrate(self, entropies: np.ndarray, truth: np.ndarray) -> None:
        """Make scores likely for held-back texts and learn which are too low to trust."""
        tries = np.geomspace(1, 200, 40)
        loss = [-np.log(np.maximum(_softmin(entropies * s)[np.arange(len(truth)), truth], 1e-9)).mean()
                for s in tries]
        self.sharpness = float(tries[int(np.argmin(loss))])
        right = entropies.argmin(1) == truth
        if right.any():
            least = np.quantile(_softmin(entropies[right] * self.sharpness).max(1), 1 - ACCEPTED)
            self.least = min(float(least), CLEAR)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether the score is high enough to trust."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        entropy = self.cross_entropy(text)
        best = int(entropy.argmin())
        score = float(_softmin(entropy[None] * self.sharpness)[0, best])
        return self.languages[best], score, score >= self.least


def _softmin(x: np.ndarray) -> np.ndarray:
    e = np.exp(x.min(1, keepdims=True) - x)
    return e / e.sum(1, keepdims=True)


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  max_labelled: int = MAX_LABELLED) -> LanguageModels:
    """Learn from at most ``max_labelled`` rows with a language and a letter in their text,
    chosen by a hash of their key."""
    order = F.xxhash64(F.col(quoted(key)).cast("string"))
    rows = docs.where(F.col(quoted(text)).rlike(r"\p{L}") & F.col(quoted(lang)).isNotNull()).select(
        F.col(quoted(key)).alias("key"), order.alias("place"), F.col(quoted(lang)).alias("lang"),
        F.col(quoted(text)).alias("text"))
    chosen = rows.select("key", "place").where("key is not null").distinct().orderBy("place", "key").limit(max_labelled)
    rows = rows.join(F.broadcast(chosen.select("key")), "key")  # at most max_labelled keys
    held_back = F.pmod("place", F.lit(10)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                keys, n = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": keys.view(np.int64), "n": n})

    grams = (rows.where(~held_back).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    counts = {}
    for name, part in grams.groupby("lang"):
        keys, n = part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy()
        by_key = np.argsort(keys)
        counts[name] = keys[by_key], n[by_key]
    models = LanguageModels(counts)

    @F.pandas_udf("array<double>")
    def entropies(texts: pd.Series) -> pd.Series:
        return texts.map(models.cross_entropy)

    if counts:
        held = rows.where(held_back & F.col("lang").isin(models.languages)).select(
            "lang", entropies("text").alias("x")).toArrow().to_pandas()
        if len(held):
            models.calibrate(np.stack(held["x"]), held["lang"].map(models.languages.index).to_numpy())
    return models


def language(text: Column, models: LanguageModels) -> Column:
    """``lang, score, trusted`` of each whole text; ``und`` and 0 where it is null or has no letter."""
    @F.pandas_udf("lang string, score double, trusted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([models.predict(t) for t in texts], columns=["lang", "score", "trusted"])

    return predict(text)


def with_language(docs: DataFrame, models: LanguageModels, text: str = "text",
                  output: str = "language") -> DataFrame:
    """``docs`` with the struct of :func:`language` in column ``output``, which replaces one of its name."""
    return with_added(docs, {output: language(F.col(quoted(text)), models)})
