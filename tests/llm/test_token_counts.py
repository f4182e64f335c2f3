import os
import random

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from shoppulse.llm import token_counts

SIGNS = ["a", "b", "the", "▁", " ", "  ", "\n", "\t", "é", "ß", "你好", "😀", "<s>", "</s>", "<unk>", "<0x41>",
         "123", "\x00", "!!", "ing", " th", "x" * 30, "\r\n", "　", "ﬁ"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_public_library(model_path):
    rng = random.Random(3)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    table = token_counts.MergeTable(token_counts.read_pieces(model_path))
    want = SentencePieceProcessor(model_file=model_path).encode(texts, num_threads=1)
    got = [n for i in range(0, len(texts), 500)
           for n in token_counts._count_texts(table, pd.Series(texts[i:i + 500]))]
    assert got == list(map(len, want))


def test_odd_rows_and_clashing_columns(spark, model_path):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (None, None, None), (2, "", "x"), (3, "word " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = token_counts.with_token_counts(docs, model_path)
    assert out.columns == ["doc_id", "text", "n_tokens"]
    library = SentencePieceProcessor(model_file=model_path)
    assert [r["n_tokens"] for r in out.collect()] == [len(library.encode(t or "")) for _, t, _ in rows]
    assert token_counts.with_token_counts(docs.limit(0), model_path).count() == 0
