import random
from math import lgamma, log, log10, pi

import numpy as np
import pytest

from shoppulse.llm import context_tree as ct


def _stream(text):
    return ct.START * ct.DEPTH + b"".join(w + b" " for w in ct._words(text)) + ct.END


def _slow_tree(texts):
    """Nodes (context, decisions so far) of all training texts, and their weights, by recursion."""
    seen = {}
    for whole in map(_stream, texts):
        for at in range(ct.DEPTH, len(whole)):
            bits = f"{whole[at]:08b}"
            for depth in range(ct.DEPTH + 1):
                for step in range(8):
                    node = seen.setdefault((whole[at - depth:at], bits[:step]), [0, 0])
                    node[int(bits[step])] += 1

    def weigh(node):
        zeros, ones = seen[node]
        own = lgamma(zeros + .5) + lgamma(ones + .5) - lgamma(zeros + ones + 1) - log(pi)
        if len(node[0]) == ct.DEPTH:
            return own, 1.0
        below = sum(weigh((bytes([c]) + node[0], node[1]))[0] for c in range(256)
                    if (bytes([c]) + node[0], node[1]) in seen)
        mixed = np.logaddexp(own, below) - log(2)
        return mixed, np.exp(own - log(2) - mixed)

    def text_log10(text):
        whole = _stream(text)
        total = 0.0
        for at in range(ct.DEPTH, len(whole)):
            bits = f"{whole[at]:08b}"
            for step in range(8):
                p = None
                for depth in range(ct.DEPTH, -1, -1):
                    node = (whole[at - depth:at], bits[:step])
                    if node in seen:
                        kt = (seen[node][1] + .5) / (sum(seen[node]) + 1)
                        own = weigh(node)[1] if p is not None else 1
                        p = own * kt + (1 - own) * (p or 0)
                p = .5 if p is None else p
                total += log10(p if bits[step] == "1" else 1 - p)
        return total

    return text_log10


def test_a_repeated_gram_is_looked_up_once(monkeypatch):
    texts = [[b"again"] * 1000, [b"again", b"once"]]
    stream, starts = ct.byte_stream(texts)
    whole = next(ct.grams(stream))[1]
    known = np.unique(whole)
    costs = -np.arange(1.0, len(known) + 1)
    asked, search = [], np.searchsorted

    def noted(a, v, *args):
        asked.append(np.size(v))
        return search(a, v, *args)

    monkeypatch.setattr(np, "searchsorted", noted)
    got = ct.score_block(texts, known, costs)
    want = np.where(whole & np.uint64(255) != ct.START[0], costs[search(known, whole)], 0)
    assert got == pytest.approx([want[:starts[1] - ct.DEPTH].sum(), want[starts[1] - ct.DEPTH:].sum()])
    assert max(asked) <= len(known)


def test_scores_equal_a_recursive_tree(spark):
    rows = [(1, "The cat the Hat"), (2, "a cat"), (3, None), (4, "hat  hat\n"), (5, "the dog é"), (None, "zebra the"),
            (6, ""), (1, "The cat the Hat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = ct.score_texts(docs, docs.doc_id.isin(1, 2, 3, 4), frequent=2, frequent_grams=9).collect()
    counts = {}
    for key, text in rows:
        if key in (1, 2, 3, 4):
            for w in [*ct._words(text), ct.END]:
                counts[w] = counts.get(w, 0) + 1
    slow, total = _slow_tree([t for key, t in rows if key in (1, 2, 3, 4)]), sum(counts.values())
    want = []
    for key, text in rows:
        tokens = [*ct._words(text), ct.END]
        want.append((key, len(tokens), sum(t in counts for t in tokens),
                     sum(log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens),
                     slow(text)))
    order = lambda r: (r[0] is None, r[0] or 0)
    got = sorted(((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in out), key=order)
    for g, w in zip(got, sorted(want, key=order), strict=True):
        assert g[:3] == w[:3]
        assert g[3:] == pytest.approx(w[3:], rel=1e-6)
    assert {r["train_tokens"] for r in out} == {total}


def test_held_out_texts_of_the_corpus_are_likelier_than_noise(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["th", "er", "on", "an", "re"], k=3))
    rows = [(i, " ".join(word() for _ in range(60))) for i in range(80)]
    rows += [(100, " ".join("".join(rng.choices("qxzjkvw", k=6)) for _ in range(60))), (101, "er" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in ct.score_texts(docs, docs.doc_id < 60).collect()}
    rate = lambda i: got[i]["score"] / got[i]["n_bytes"]
    assert min(rate(i) for i in range(60, 80)) > 3 * rate(100)
    none = ct.score_texts(docs, docs.doc_id < 0).collect()
    assert len(none) == len(rows) and {r["train_tokens"] for r in none} == {0}
    assert ct.score_texts(docs.limit(0), docs.doc_id < 60).count() == 0


def test_scores_do_not_depend_on_where_blocks_end(monkeypatch):
    texts = [ct._words(t) for t in ("the cat and the hat", "", "a " * 40, "hat")]
    found, n = np.unique(np.concatenate([g for _, g in ct.grams(ct.byte_stream(texts)[0])]), return_counts=True)
    chances, sums = ct.weigh_subtrees(found, n)
    costs = ct.ShortContexts(sums).log10(found, chances)
    whole = ct.score_block(texts, found, costs)
    monkeypatch.setattr(ct, "BLOCK", 7)
    assert ct.score_block(texts, found, costs) == pytest.approx(whole)
    assert [ct.score_block([t], found, costs)[0] for t in texts] == pytest.approx(whole)


def test_log_gamma():
    x = np.array([0.5, 1.0, 2.5, 1e3, 1e9])
    assert ct._log_gamma(x) == pytest.approx([lgamma(v) for v in x], rel=1e-9, abs=1e-6)
