"""Benchmark passages in training documents, found although some words were changed.

Spaced seeds hash a few words at fixed distances and ignore those in between,
so that a changed word spoils only the seeds that look at it. Seeds of the
benchmark are joined with seeds of all documents; around every hit the
benchmark text is then compared word by word with the document, and the best
window counts. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import free_name, quoted, row_key, sized, stored

#: Word positions that each seed looks at: one hits whichever words of a window are changed, up to its agreement.
SEEDS = ((0, 1, 3, 4, 6), (0, 2, 3, 4, 7), (0, 1, 5, 6, 7))
#: Words of the compared window, or all words of a shorter item, and how many must agree.
WINDOW, AGREEMENT = 20, 0.8
#: Neighbouring hits that are compared together; with a window on both sides they fit in 64 bits.
_BLOCK = 10
#: Items of fewer words are found by all their words at once.
_SHORTEST = max(map(max, SEEDS)) + 1
#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u312F\u31A0-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
             r"\x{20000}-\x{3FFFF}")
_WORD = (rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]][\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED}]]*"
         rf"|[\p{{L}}&&[{_UNSPACED}]]\p{{M}}*|\p{{N}}+")


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits of a whole text.

    In scripts without spaces each letter is a word. Marks belong to their letter.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _seeds(texts: DataFrame, seeds: dict[int, tuple[int, ...]], *kept: str) -> DataFrame:
    """``kept`` columns with a row for each ``seed`` of array ``words`` and its position ``at``."""
    def seed(number: int, offsets: tuple[int, ...]) -> Column:
        looked_at = [F.get("words", F.col("at") + o) for o in offsets]
        return F.when(looked_at[-1].isNotNull(), F.xxhash64(F.lit(number), *looked_at))

    places = texts.where(F.size("words") > 0).select(
        *kept, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    return places.select(*kept, "at", F.explode(F.array(
        *(seed(i, s) for i, s in seeds.items()))).alias("seed")).where("seed is not null")


def _best_window() -> Column:
    """Most ones among ``length`` neighbours of the last ``size`` bits of ``bits``."""
    ones = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("length")) - 1
    return F.array_max(F.transform(F.sequence(F.lit(0), F.col("size") - F.col("length")), lambda skipped: F.bit_count(
        F.call_function("shiftright", F.col("bits"), skipped).bitwiseAND(ones))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id, item_id, agreement, row_key`` under the names of the
    keys: the largest share of equal words in a window of :data:`WINDOW` words,
    at least :data:`AGREEMENT`. Items of fewer than eight words match only where
    all their words follow each other. Null texts and items without words match
    nothing; rows that repeat both key and text give one pair. ``row_key`` tells apart
    documents whose keys are null or repeated.
    """
    same = row_key(docs, key, text)
    items = stored(benchmark.select(F.col(quoted(item_key)).alias("item"),
                                    words(F.col(quoted(item_text))).alias("words"))
                   .where(F.size("words") > 0).distinct()
                   .withColumn("item_no", F.monotonically_increasing_id()), "leaks")
    sizes = items.where(F.size("words") < _SHORTEST).select(F.size("words").alias("n")).distinct().collect()
    spaced, whole = dict(enumerate(SEEDS)), {-r["n"]: tuple(range(r["n"])) for r in sizes}
    item_seeds = _seeds(items.where(F.size("words") >= _SHORTEST), spaced, "item_no").withColumn("short", F.lit(False))
    for number, offsets in whole.items():
        item_seeds = item_seeds.unionByName(_seeds(items.where(F.size("words") == len(offsets)), {
            number: offsets}, "item_no").withColumn("short", F.lit(True)))
    item_seeds = stored(item_seeds.withColumnRenamed("at", "item_at"), "leaks")
    doc_seeds = _seeds(docs.select(same.alias("doc"), words(F.col(quoted(text))).alias("words")), spaced | whole, "doc")
    # Hits of one passage share their shift; one stretch holds all windows around ten neighbouring hits.
    # Of a short item, which is hit only where it is whole, one hit is enough.
    shift = F.col("at") - F.col("item_at")
    hits = (doc_seeds.join(sized(item_seeds, 24), "seed")
            .groupBy("doc", "item_no", F.floor(F.col("item_at") / _BLOCK).cast("int").alias("block"),
                     F.when(~F.col("short"), shift).alias("passage")).agg(F.min(shift).alias("shift")))
    start = F.greatest(F.lit(0), F.col("block") * _BLOCK - WINDOW)
    end = F.least(F.size("words"), (F.col("block") + 1) * _BLOCK + WINDOW)
    stretches = stored(hits.join(sized(items, 4096), "item_no").select(
        "doc", "item", (F.col("shift") + start).alias("from"),
        F.least(F.size("words"), F.lit(WINDOW)).alias("length"),
        F.transform(F.slice("words", start + 1, end - start), lambda w: F.xxhash64(w)).alias("stretch")), "leaks")
    found = (docs.select(F.col(quoted(key)).alias("key"), same.alias("doc"), F.col(quoted(text)).alias("text"))
             .join(sized(stretches.select("doc").distinct(), 16), "doc", "left_semi")
             .select("key", "doc", words(F.col("text")).alias("words"))
             .join(sized(stretches, 8 * (_BLOCK + 2 * WINDOW) + 64), "doc"))
    equal = F.transform("stretch", lambda h, i: (h == F.xxhash64(F.get("words", F.col("from") + i))).cast("long"))
    return (found.select("key", "item", "doc", "length", F.size("stretch").alias("size"),
                         F.aggregate(equal, F.lit(0).cast("long"), lambda bits, e: bits * 2 + e).alias("bits"))
            .where(F.bit_count("bits") >= F.col("length") * AGREEMENT)
            .select("key", "item", "doc", (_best_window() / F.col("length")).alias("agreement"))
            .where(F.col("agreement") >= AGREEMENT)
            .groupBy(F.col("key").alias(key), F.col("item").alias(item_key), F.col("doc").alias("row_key"))
            .agg(F.max("agreement").alias("agreement")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns are kept as they are."""
    leaks = find_leaks(docs, benchmark, key, text, item_key, item_text)
    leaked_row = free_name(docs, "leaked_row")
    leaked = stored(leaks.select(F.col("row_key").alias(leaked_row)).distinct(), "leaks")
    return docs.join(sized(leaked, 16), row_key(docs, key, text) == F.col(leaked_row), "left_anti")
