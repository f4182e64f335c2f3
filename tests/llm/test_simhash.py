import numpy as np
import xxhash

from shoppulse.llm import simhash


def _slow_print(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, bits):
    root = {v: v for v in values}
    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    return {v: find(v) for v in values}


def test_fingerprint_counts_bits_of_all_shingles():
    for text in (None, "", " \n", "One", "one two", "a b c d a b c", "w Ä y " * 400):
        assert simhash.fingerprint(text) == _slow_print(text)


def test_trie_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [int(b) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))) for b in base]
    values = np.unique(np.array([*map(int, base), *near, 0, 2**64 - 1, 1, 3, 7], np.uint64))
    for budget in (0, 1, 2, 3):
        found = {tuple(sorted(p)) for a, b in simhash.close_pairs(values, len(values), 0, 0, budget)
                 for p in zip(a.tolist(), b.tolist(), strict=True)}
        want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                if int(values[i] ^ values[j]).bit_count() <= budget}
        assert found == want


def test_links_across_subtries_connect_components(spark):
    rng = np.random.default_rng(6)
    values = {int(v) for v in rng.integers(0, 2**64, 40, dtype=np.uint64)}
    values |= {v ^ 1 << b for v in list(values)[:20] for b in (63, 62, 5)} | {0, 1 << 63, 3 << 62}
    signed = [(v - (v >> 63 << 64),) for v in values]
    old, simhash.SUBTRIE = simhash.SUBTRIE, 8
    try:
        links = simhash.close_links(spark.createDataFrame(signed, "node long")).collect()
    finally:
        simhash.SUBTRIE = old
    root = {v: v for v in values}
    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for r in links:
        a, b = r["src"] % 2**64, r["dst"] % 2**64
        assert (a, b) and a != b
        root[find(a)] = find(b)
    want = _components(values, 2)
    same = lambda label: {frozenset(v for v in values if label(v) == k) for k in map(label, values)}
    assert same(find) == same(want.get)


def test_groups_and_drop_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "a"), (4, long + " tail", "a"), (9, long, "b"), (1, "quite another text here", "b"),
            (None, None, None), (7, "", None), (8, " ", None), (None, long, None), (7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_groups(docs).collect()}
    assert got == {(5, 4), (4, 4), (9, 4), (None, 4), (1, 1), (None, 7), (7, 7), (8, 7)}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 7, 7]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_components_with_the_same_smallest_key_keep_one_document_each(spark):
    texts = [" ".join(f"{name}{i}" for i in range(400)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[0] + " tail"), (None, texts[1]), (3, texts[2]), (3, texts[3])]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [("a", None), ("b", None), ("c", 3), ("d", 3)]


def test_columns_named_like_helpers_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (2, "a b c d", "y")], "doc_id long, text string, kept_row string")
    assert [tuple(r) for r in simhash.drop_near_copies(docs).collect()] == [(1, "a b c d", "x")]
