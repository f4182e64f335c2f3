import random

from shoppulse.llm import decontamination as leaks


def _text(n, seed):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(n)]


def test_changed_passages_are_found_and_clean_texts_left(spark):
    items = [_text(n, n) for n in (8, 15, 18, 30, 60, 200)]
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)]
                                  + [(90, None), (91, "too short"), (None, "")], "item_id long, text string")
    rows, want = [], set()
    for i, item in enumerate(items):
        for k in range(12):
            words = list(item)
            for p in range(k % 10, len(words), 10):  # every tenth word is replaced
                words[p] = "other"
            around = _text(40, 1000 + i * 20 + k)
            rows.append((i * 100 + k, " ".join(around[:k * 3] + words + around[k * 3:]).upper()))
            want.add((i * 100 + k, i))
    rows += [(5000 + k, " ".join(_text(300, 7000 + k))) for k in range(40)]
    rows += [(6000, " ".join(items[4][:9] + _text(50, 3))), (None, None), (6001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, bench).collect()}
    assert got == want


def test_dropping_leaks_judges_rows_alone(spark):
    passage = " ".join(_text(30, 1))
    rows = [(None, passage, "x"), (None, "clean " * 30, "x"), (1, passage, "x"), (1, "clean", "x"),
            (2, passage * 2000, "x"), (3, None, None), (1, passage, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    bench = spark.createDataFrame([(1, passage), (1, passage)], "item_id long, text string")
    out = leaks.drop_leaks(docs, bench)
    assert out.columns == docs.columns
    assert sorted((r["text"] or "")[:5] for r in out.collect()) == ["", "clean", "clean"]
    assert leaks.drop_leaks(docs, bench.limit(0)).count() == len(rows)
    assert leaks.drop_leaks(docs.limit(0), bench).count() == 0


def test_excerpts_are_found_wherever_they_start(spark):
    item = _text(59, 1)
    rows, want = [], {}
    for n in (16, 18, 20):
        for at in range(len(item) - n + 1):
            rows.append((n * 100 + at, " ".join(_text(30, 5000 + at) + item[at:at + n] + _text(30, 6000 + at))))
            want[n * 100 + at] = n / 20
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r["doc_id"]: r["agreement"] for r in leaks.find_leaks(docs, bench).collect()} == want


def test_short_items_and_scripts_without_spaces(spark):
    chinese, thai = "水在标准大气压下的沸点是多少摄氏度", "เมืองหลวงของไทยคือที่ไหน"
    items = [chinese, "首都是哪", "Who wrote Hamlet?", thai, "?!"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([
        (0, f"今天我们来讨论{chinese}这个问题"), (1, "法国的首都是哪里"), (2, "so who  wrote hamlet, who wrote Hamlet"),
        (3, f"ถาม{thai}ตอบ"), (4, "who wrote the Hamlet"), (5, "首都在哪"), (6, "Who wrote"), (7, "❤️ ?!")],
        "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["agreement"] for r in leaks.find_leaks(docs, bench).collect()}
    assert got == {(i, i): 1.0 for i in range(4)}
