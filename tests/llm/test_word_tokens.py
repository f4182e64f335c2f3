import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import queries, word_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def encoder():
    with open(VOCABULARY, encoding="utf-8") as f:
        return word_tokens.Encoder(f.read())


def _odd_texts(n):
    """Made-up texts of letters, signs and white space that are easy to get wrong."""
    draw = random.Random(3)
    signs = "abcABC  \n\t'sdD<|>éÉßİΣσς北京あ½²①각़ि𝓗😀👍🏽.,_\0\x7f\xad\x1c\x85\xa0́‍"
    texts = []
    for i in range(n):
        text = "".join(draw.choice(signs if i % 3 else "aehlnot") for _ in range(draw.choice([1, 6, 40])))
        texts.append(text + draw.choice(["", "", "<|endoftext|>", "<|startoftext|>x", "<|endoftext"]))
    return texts


def test_ids_equal_the_library(encoder, library):
    texts = [*_odd_texts(4000), "", " ", "ab" * 5000, "a" * 999, "北京" * 300, "word " * 3000]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_seams_hold_where_merging_keeps_both_tokens(encoder):
    merges, draw = encoder.merges, np.random.default_rng(5)
    text = {i: s for s, i in merges.ids.items()}
    a = draw.choice(list(merges.inner.values()), 3000)
    b = draw.choice([*merges.last.values()], 3000)
    want = [merges.merge((text[x] + text[y]).removesuffix(merges.end)) == [x, y] for x, y in zip(a, b)]
    assert merges.seam_holds(a, b).tolist() == want
    assert 0 < sum(want) < len(want)


def test_columns_round_trip_and_keep_others(spark, library):
    rows = [(1, "Hello  wörld<|endoftext|>", "x"), (1, "Hello  wörld<|endoftext|>", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Token_IDs string")
    out = word_tokens.with_token_ids(docs, VOCABULARY)
    assert out.columns == ["doc_id", "text", "token_ids"]
    back = out.select("text", "token_ids", word_tokens.token_text(spark, F.col("token_ids"), VOCABULARY).alias("back"))
    for r in back.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)
    assert word_tokens.with_token_ids(docs.limit(0), VOCABULARY).count() == 0


def test_document_digests(spark, odd, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.document_token_ids(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest())
