"""Many keyword searches at once, through an n-gram index.

Matching every logged keyword against every product name of its day would
pair all keywords with all names. Instead each distinct name is indexed by
its lower-cased 1-, 2- and 3-character substrings, each search term asks for
its own substrings of length min(3, len(term)), and only names holding all
of a term's grams become candidates; candidates are then checked exactly.
Work follows the candidate matches rather than keywords times names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.text import lower_each, search_terms

GRAM = 3


def _grams(text: Column, size: Column) -> Column:
    """Distinct substrings of ``text`` of length ``size`` (empty when shorter)."""
    n = F.length(text) - size + 1
    starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def match_keywords(queries: DataFrame, names: DataFrame) -> DataFrame:
    """``queries(dt, keyword)`` x ``names(dt, sku_name)`` -> the
    ``(dt, keyword, sku_name)`` rows where the name contains every term of
    the keyword (lower-cased, literal). A blank keyword matches every name of
    its day, a null name included."""
    q = queries.select("dt", "keyword", search_terms(F.col("keyword")).alias("terms")).distinct()
    blank = (q.where(F.size("terms") == 0)
             .join(names.select("dt", "sku_name").distinct(), "dt")
             .select("dt", "keyword", "sku_name"))
    terms = (q.where(F.size("terms") > 0)
             .select("dt", "keyword", F.size(F.array_distinct("terms")).alias("n_terms"),
                     F.explode("terms").alias("term")).distinct())
    term_grams = (terms.select("dt", "term").distinct()
                  .withColumn("gram", F.explode(_grams(F.col("term"),
                                                       F.least(F.length("term"), F.lit(GRAM)))))
                  .withColumn("n_grams", F.size(_grams(F.col("term"),
                                                       F.least(F.length("term"), F.lit(GRAM))))))
    lowered = (names.where(F.col("sku_name").isNotNull()).select("dt", "sku_name").distinct()
               .withColumn("low", lower_each(F.col("sku_name"))))
    name_grams = lowered.select(
        "dt", "sku_name", "low",
        F.explode(F.array_distinct(F.flatten(F.array(
            *[_grams(F.col("low"), F.lit(k)) for k in range(1, GRAM + 1)])))).alias("gram"))
    candidates = (term_grams.join(name_grams, ["dt", "gram"])
                  .groupBy("dt", "term", "sku_name", "low")
                  .agg(F.count("*").alias("hit"), F.first("n_grams").alias("n_grams"))
                  .where((F.col("hit") == F.col("n_grams"))
                         & (F.instr(F.col("low"), F.col("term")) > 0)))
    matched = (terms.join(candidates.select("dt", "term", "sku_name"), ["dt", "term"])
               .groupBy("dt", "keyword", "sku_name")
               .agg(F.count("*").alias("hit"), F.first("n_terms").alias("n_terms"))
               .where(F.col("hit") == F.col("n_terms"))
               .select("dt", "keyword", "sku_name"))
    return blank.unionByName(matched)
