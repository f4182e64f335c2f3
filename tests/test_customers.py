"""Users, carts, provinces, funnels and restored tables against plain Python."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from rows import entry, image
from shoppulse.plans import cdc, customers, devices, logs, orders, restore, sales
from shoppulse.sources.schemas import BINLOG_SCHEMA


@pytest.fixture(scope="module")
def told(spark, odd):
    """Rows of the tables that the questions build on."""
    read = lambda df: [r.asDict() for r in df.collect()]
    return {"launches": read(logs.parse_startup_logs(spark, odd)), "events": read(logs.event_log_table(spark, odd)),
            "orders": read(orders.orders_with_entry(spark, odd)), "lines": read(orders.order_lines(spark, odd)),
            "users": read(cdc.user_dim_upsert(spark, odd)), "sales": read(sales.sale_detail_build(spark, odd)),
            "dau": read(devices.dau_backfill(spark, odd)), "skus": read(spark.read.parquet(f"{odd}/sku_info.parquet"))}


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_abandoned_carts(spark, odd, told):
    adds, time, last = defaultdict(list), {o["id"]: o["exec_ms"] for o in told["orders"]}, {}
    for e in told["events"]:
        if e["evid"] == "add_cart" and e["uid"] and e["itemid"] is not None:
            adds[e["uid"], e["itemid"]].append(e["ts"])
    for s in told["sales"]:
        key = s["user_id"], s["sku_id"]
        last[key] = max(last.get(key, 0), time[s["order_id"]])
    skus = {s["sku_id"]: (s["sku_name"], s["price"]) for s in told["skus"]}
    want = Counter((u, i, len(ts), max(ts), *skus.get(i, (None, None))) for (u, i), ts in adds.items()
                   if last.get((u, str(i)), -1) < max(ts))
    assert want and _rows(customers.abandoned_carts(spark, odd)) == want


def test_user_overview(spark, odd, told):
    profile = {u["id"]: (True, u["gender"], u["user_level"]) for u in told["users"]}
    seen, bought, units = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for m in told["launches"] + told["events"]:
        seen[m["uid"]].append(m)
    for o in told["orders"]:
        bought[o["user_id"]].append(o)
    for s in told["sales"]:
        if s["sku_tm_id"] is not None:
            units[s["user_id"]][s["sku_tm_id"]] += s["sku_num"] or 0
    want = Counter()
    for u in {*profile, *seen, *bought} - {None, ""}:
        mine, os = seen.get(u, []), bought.get(u, [])
        want[(u, *profile.get(u, (False, None, None)), len({m["mid"] for m in mine}), len({m["log_date"] for m in mine}),
              max((m["ts"] for m in mine), default=None), len(os), sum(o["total_amount"] or 0 for o in os),
              max((o["create_date"] for o in os), default=None),
              min(units[u], key=lambda t: (-units[u][t], t), default=None))] += 1
    assert _rows(customers.user_overview(spark, odd)) == want


def test_province_dau(spark, odd, told):
    latest, names = {}, {str(r["id"]): r["name"] for r in spark.read.parquet(f"{odd}/base_province.parquet").collect()}
    for o in told["orders"]:
        key = o["create_time"].replace("/", "-"), o["id"], o["province_id"]
        if o["user_id"] and key[:2] > latest.get(o["user_id"], ("", ""))[:2]:
            latest[o["user_id"]] = key
    count = Counter((d["log_date"], latest.get(d["uid"], (None,) * 3)[2]) for d in told["dau"])
    assert _rows(customers.province_dau(spark, odd)) == Counter((d, p, names.get(p), n) for (d, p), n in count.items())


def test_orders_and_lines_reconciled(spark, odd, told):
    lines, amount = defaultdict(list), {o["id"]: o["total_amount"] for o in told["orders"]}
    for r in told["lines"]:
        lines[r["order_id"]].append(None if None in (r["order_price"], r["sku_num"]) else r["order_price"] * r["sku_num"])
    want = Counter()
    for k in {*lines, *amount}:
        total = sum(lines[k]) if lines[k] and None not in lines[k] else None
        gap = None if None in (total, amount.get(k)) else amount[k] - total
        want[k, k in amount, amount.get(k), len(lines[k]), total, gap] += 1
    assert _rows(orders.order_line_reconciliation(spark, odd)) == want


def test_price_drift(spark, odd, told):
    price, groups = {r["order_detail_id"]: r["order_price"] for r in told["lines"]}, defaultdict(list)
    for s in told["sales"]:
        if price[s["order_detail_id"]] is not None:
            groups[s["dt"], s["sku_id"], s["sku_price"]].append(Fraction(price[s["order_detail_id"]]))
    want = Counter((d, k, len(ps), c, float(sum(ps) / len(ps)), None if c is None else float(Fraction(c) - sum(ps) / len(ps)))
                   for (d, k, c), ps in groups.items())
    assert want and _rows(sales.sku_price_drift(spark, odd)) == want


def test_database_restore(spark, odd, tmp_path):
    """Made-up changes: a moved id, a delete, a column met late, unreadable images; then the whole feed."""
    twice = image(id=7) + image(id=8)
    feed = [entry(1, "a", "INSERT", [([], image(id=1, x="p")), ([], image(id=2, x=None)), ([], image(x="none")), ([], twice)]),
            entry(2, "a", "UPDATE", [(image(id=1), image(id=3, x="q", X="late"))]), entry(2, "b/c", "INSERT", [([], image(id="k"))]),
            entry(3, "a", "DELETE", [(image(id=2), [])]), entry(4, "a", "INSERT", [([], image(id=2, x="again"))], exec_ms=9)]
    df = spark.createDataFrame(feed + feed[:2], BINLOG_SCHEMA)
    out = str(tmp_path / "db")
    assert restore.restore_database(df, out, 5) == ["a", "b/c"]
    assert [r.asDict() for r in spark.read.option("mergeSchema", True).parquet(out + "/a").collect()] == [{"X": "late", "id": "3", "x_2": "q"}]
    assert spark.read.parquet(out + "/_quarantine").count() == 2

    state = {}
    seen = {r["entry_id"]: r for r in spark.read.parquet(f"{odd}/binlog_entries.parquet").collect()}
    for e in (seen[k] for k in sorted(k for k in seen if k is not None)):
        if e["entry_type"] != "ROWDATA" or e["db_name"] != "shopdb" or e["table_name"] is None or e["exec_ms"] > restore.AS_OF_MS:
            continue
        for c in e["row_changes"] or []:
            used = (c["before"] if e["event_type"] == "DELETE" else c["after"]) or []
            names, values = [x["name"] for x in used], {x["name"]: x["value"] for x in used}
            if e["event_type"] not in ("INSERT", "UPDATE", "DELETE") or None in names or len(values) < len(names) or not values.get("id"):
                continue
            old = next((x["value"] for x in c["before"] or [] if x["name"] == "id"), None)
            if e["event_type"] == "DELETE" or old and e["event_type"] == "UPDATE":
                state.pop((e["table_name"], old), None)
            if e["event_type"] != "DELETE":
                state[e["table_name"], values["id"]] = values, e["entry_id"]
    got = {(r["table_name"], r["id"]): (r["row_values"], r["entry_id"]) for r in restore.database_restore(spark, odd).collect()}
    assert got == state and state
