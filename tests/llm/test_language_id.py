import random

import numpy as np
import pytest

from shoppulse.llm import language_id

#: Made-up languages: syllables that their words are built from.
SYLLABLES = {"aa": "ka lo mi ne tu ra".split(), "bb": "sch ung er lich ät zu".split(), "cc": "ka lo ung er пи ты".split()}


def _text(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_held_out_texts_are_named_and_odd_rows_defined(spark):
    rows = [(i * 3 + j, _text(lang, 40, i), lang) for i in range(60) for j, lang in enumerate(SYLLABLES)]
    rows += [(None, "mi ne", "aa"), (900, None, "aa"), (901, "ka lo", None), (0, rows[0][1], "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs)
    new = [(i, _text(lang, 12, 5000 + i), lang) for i in range(40) for lang in SYLLABLES]
    new += [(1, None, "und"), (2, "", "und"), (3, "12 + 7 !?", "und"), (4, _text("bb", 30_000, 1), "bb")]
    out = language_id.with_language(spark.createDataFrame(new, "doc_id long, text string, language string"), models)
    got = out.collect()
    assert out.columns == ["doc_id", "text", "language"] and len(got) == len(new)
    named = {(r["doc_id"], r["text"]): r["language"] for r in got}
    right = [named[i, t]["lang"] == lang for i, t, lang in new]
    assert np.mean(right) > 0.97 and all(right[-4:])
    assert all(0 <= x["score"] <= 1 for x in named.values()) and named[1, None]["score"] == 0


def test_probabilities_after_each_context_sum_to_one():
    keys, n = np.unique(language_id.ngrams("abab abc cab ab"), return_counts=True)
    models = language_id.LanguageModels({"xx": (keys, n)})
    letters = [ord(c) for c in "abc "]
    for context in ("ab ", " ab", "cab", "zzz"):
        base = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        p = sum(np.exp(_log_p(models, base | x)) for x in letters)
        assert p == pytest.approx(1 - np.exp(_log_p(models, base | ord("q"))), abs=1e-5)


def _log_p(models, key):
    keys, total = np.array([key], np.uint64), 0.0
    for order in range(4, 0, -1):
        table = models.tables[order - 1]
        at = table.find(keys)
        if at[0] < len(table.keys):
            return total + table.values[at[0], 0]
        total += models.backoff[order - 1].values[models.backoff[order - 1].find(keys >> np.uint64(16))][0, 0]
        keys = keys & np.uint64((1 << 16 * (order - 1)) - 1)
    return total + models.unseen


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    models = language_id.fit_languages(docs)
    assert language_id.with_language(docs, models).first()["language"]["lang"] == "und"


def test_texts_without_letters_teach_nothing(spark):
    rows = [(i, t, lang) for i in range(300) for t, lang in [(f"the cat sat on the mat {i}", "en"), (f"der hund lief nach haus {i}", "de")]]
    docs = spark.createDataFrame([(n, t, lang) for n, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    empty = spark.createDataFrame([(5000 + i, ["", "123", "\u00bd \u00b2"][i % 3], "en") for i in range(40)], docs.schema)
    texts = ["the cat sat", "der hund lief", "\U0001D4D7\U0001D4EE\U0001D4F5", "\u00bd \u00b2 \u2460", "", None]
    plain, mixed = (language_id.fit_languages(d) for d in (docs, docs.unionByName(empty)))
    found = [plain.predict(t) for t in texts]
    assert found == [mixed.predict(t) for t in texts]
    assert [f[0] for f in found[:2]] == ["en", "de"] and found[0][2] and found[1][2]
    assert 0 <= found[2][1] <= 1 and [f[0] for f in found[3:]] == ["und"] * 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.with_language(docs, language_id.fit_languages(docs)).count() == 0
