"""The ready-made jobs over whole tables with nulls and copies, against plain Python."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest
import regex
import sentencepiece
import xxhash
from test_mixing import _slow_targets

import corpus_pipeline
from shoppulse.llm import decontamination, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _fold(key, parts):
    return crc32(str(key).encode()) % parts


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def texts(docs):
    return {k: r["text"] or "" for k, r in docs.items()}


def _by_id(df, docs):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    return {r["doc_id"]: r for r in rows}


def test_document_tokens(spark, odd, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for k, r in _by_id(queries.document_tokens(spark, odd), texts).items():
        n = len(library.encode(texts[k]))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[k].encode()), n, n > 4096)


def test_source_mix(spark, odd, docs, texts):
    sizes, taken = Counter(), Counter()
    for k, r in docs.items():
        sizes[r["source"]] += len(WORD.findall(texts[k]))
    want = _slow_targets(sizes)
    for k, r in _by_id(queries.source_mix(spark, odd), docs).items():
        source, n = docs[k]["source"], len(WORD.findall(texts[k]))
        assert (r["size"], r["source_size"]) == (n, sizes[source])
        assert r["target"] == pytest.approx(want[source])
        assert r["taken"] in (0, n, 2 * n)
        taken[source] += r["taken"]
    assert sum(taken.values()) == pytest.approx(sum(want.values()), rel=0.1)


def test_text_likelihood(spark, odd, texts):
    tokens = {k: [*WORD.findall(t.translate(LOWER)), None] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if _fold(k, 7) != 2 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    better = []
    for k, r in _by_id(queries.text_likelihood(spark, odd), texts).items():
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            _fold(k, 7) == 2, len(tokens[k]), sum(w in counts for w in tokens[k]), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[k]))
        assert r["score"] < 0
        better += [r["score"] / r["n_tokens"]] * r["held_out"]
    assert len(better) > 50 and np.mean(better) > -6


def test_exact_duplicates(spark, odd, texts):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[t.translate(LOWER)].append(k)
    got = _by_id(queries.exact_duplicates(spark, odd), texts)
    for text, keys in groups.items():
        for k in keys:
            assert tuple(got[k][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == (
                max(keys), len(keys), k == max(keys), sha256(text.encode()).hexdigest())


def _fingerprint(text):
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicates(spark, odd, texts):
    keys = sorted(texts)
    prints = np.array([_fingerprint(texts[k]) for k in keys], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    smallest = np.arange(len(keys))
    while (found := np.where(near, smallest, len(keys)).min(1)).tolist() != smallest.tolist():
        smallest = found
    got = _by_id(queries.near_duplicates(spark, odd), texts)
    for i, k in enumerate(keys):
        assert (got[k]["fingerprint"], got[k]["component_id"]) == (f"{int(prints[i]):016x}", keys[smallest[i]])


def _words(text):
    return regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*", (text or "").lower())


def test_benchmark_leaks(spark, odd, texts):
    """Every full window of every item is laid over every place of every document."""
    size, numbers = decontamination.WINDOW, {}
    number = lambda words: [numbers.setdefault(w, len(numbers)) for w in words]
    items = {r["item_id"]: np.array(number(_words(r["text"]))) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()}
    longest = max(map(len, items.values()))
    stream, owner = [-1] * longest, [None] * longest
    for k, t in texts.items():
        words = number(_words(t))
        stream += words + [-1] * longest
        owner += [k] * (len(words) + longest)
    stream, want = np.array(stream), {}
    for item, words in items.items():
        if len(words) < size:
            continue
        places = len(stream) - len(words)
        run = np.zeros((len(words) + 1, places), np.int16)
        for i, w in enumerate(words):
            run[i + 1] = run[i] + (stream[i:i + places] == w)
        best = (run[size:] - run[:-size]).max(0)
        for at in np.flatnonzero(best >= size * decontamination.AGREEMENT):
            end = at + len(words) - 1
            owners = {owner[at], owner[end]} - {None}
            k = next(o for o in sorted(owners, key=lambda o: o != owner[at + len(words) // 2]))
            want[k, item] = max(want.get((k, item), 0), best[at] / size)
    got = {(r["doc_id"], r["item_id"]): r["agreement"] for r in queries.benchmark_leaks(spark, odd).collect()}
    assert {k: v for k, v in got.items() if len(items[k[1]]) >= size} == want and want


def test_document_languages(spark, odd, docs):
    rows = _by_id(queries.document_languages(spark, odd), docs)
    told = [r["lang_pred"] == docs[k]["lang"] for k, r in rows.items() if r["held_out"] and docs[k]["lang"] and docs[k]["text"]]
    assert len(told) > 50 and np.mean(told) > 0.95
    for k, r in rows.items():
        assert r["held_out"] == (_fold(k, 5) == 0) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not regex.search(r"\p{L}", docs[k]["text"] or ""))


def test_page_texts(spark, odd):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    rows = queries.page_texts(spark, odd).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(pages)
    for r in rows:
        assert r["n_chars"] == len(r["text"]) and (pages[r["page_id"]] or r["text"] == "")
        assert all(block == " ".join(block.split()) for block in r["text"].split("\n\n"))


def test_pipeline_stages_in_turn(spark, odd, docs, texts):
    """Each stage keeps the columns and judges what the one before it kept."""
    columns, left = list(next(iter(docs.values())).asDict()), spark.read.parquet(f"{odd}/documents.parquet")
    kept = [set(docs)]
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, odd)
        rows = left.collect()
        assert left.columns[:len(columns)] == columns
        assert all(r["text"] == docs[r["doc_id"]]["text"] for r in rows)
        kept.append({r["doc_id"] for r in rows})
        assert kept[-1] <= kept[-2], name
    same = [texts[k].translate(LOWER) for k in kept[2]]
    assert len(set(same)) == len(same) and {texts[k].translate(LOWER) for k in kept[1]} == set(same)
    assert Counter(map(str, corpus_pipeline.run(spark, odd).collect())) == Counter(map(str, rows))
