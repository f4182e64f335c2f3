import hashlib

from shoppulse.llm import exact_dedup
from shoppulse.llm.common import ascii_lower


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _rows():
    texts = ["", None, "a", "A", "ab", "Ä", "ä", "same start, one end", "same start, other end",
             "x" * 900, "X" * 900, "x" * 901, "y" * 40_000, "y" * 40_000, "y" * 39_999 + "z"]
    rows = [(i * 3 % 31, t, "k") for i, t in enumerate(texts)]
    return rows + [(50, "a", None), (50, "a", None), (None, "ab", "k"), (None, "alone", "k")]


def test_groups_equal_a_dictionary_of_texts(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    out = exact_dedup.exact_groups(docs, first=4, growth=8).collect()
    groups = {}
    for key, text, _ in rows:
        groups.setdefault(_lower(text), []).append(key)
    assert len(out) == len(rows)
    for r in out:
        keys = groups[_lower(r["text"])]
        assert r["group_size"] == len(keys)
        assert r["keep_id"] == max((k for k in keys if k is not None), default=None)
    stay = [r for r in out if r["kept"]]
    assert sorted(_lower(r["text"]) for r in stay) == sorted(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in stay)


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, row string")
    out = exact_dedup.drop_exact_copies(docs)
    assert out.columns == docs.columns
    assert out.count() == len({_lower(t) for _, t, _ in _rows()})
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def test_digest_is_of_the_normalised_text(spark):
    docs = spark.createDataFrame([("ÄB",), (None,)], "text string")
    got = [r[0] for r in docs.select(exact_dedup.text_digest(docs.text)).collect()]
    assert got == [hashlib.sha256(t.encode()).hexdigest() for t in ("Äb", "")]
    assert docs.select(ascii_lower(docs.text)).first()[0] == "Äb"
