"""The n-gram keyword matcher equals a literal substring check."""

import re

from shoppulse.operators.search import match_keywords

# Made-up product names and keywords for the test.
NAMES = ["Red Kettle", "red 100% cotton", "Halvard Straße", "ＰＲＯ Cup", "a", "ab", None,
         "Blue  Mug Pro", "100_cotton"]
KEYWORDS = ["red", "RED kettle", "100%", "10_", "strasse", "straße", "ｐｒｏ", "pro", "a", "b",
            "mug pro", "kettle kettle", "", None, "  \t", "zzz", "abc"]


def brute(name, keyword):
    terms = [t for t in re.split(r"[ \t\n\r\f\v]+", (keyword or "").lower()) if t]
    if not terms:
        return True
    return name is not None and all(t in name.lower() for t in terms)


def test_index_matches_brute_force(spark):
    names = spark.createDataFrame([("d", n) for n in NAMES], "dt string, sku_name string")
    queries = spark.createDataFrame([("d", k) for k in KEYWORDS] + [("e", "red")],
                                    "dt string, keyword string")
    got = sorted((r["keyword"] or "<null>", r["sku_name"] or "<null>")
                 for r in match_keywords(queries, names).collect())
    want = sorted((k or "<null>", n or "<null>") for k in KEYWORDS for n in NAMES if brute(n, k))
    assert got == want
