"""Logged search requests against a plain-Python search over the sale detail."""

import os
import re
from datetime import datetime

import pytest

from executed import counted
from rows import entry, image, write_tables
from shoppulse.plans import sales


def brute_force(detail, request):
    terms = [t for t in re.split(r"[ \t\n\r\f\v]+", (request.keyword or "").lower()) if t]

    def hit(row):
        if request.query_date is None or row.dt != request.query_date:
            return False
        if not terms:
            return True
        return row.sku_name is not None and all(t in row.sku_name.lower() for t in terms)

    hits = [r for r in detail if hit(r)]
    ids = sorted(r.order_detail_id for r in hits)
    start, size = max(request.start_row or 0, 0), max(request.page_size or 0, 0)
    ages = [h.user_age for h in hits if h.user_age is not None]
    return (len(hits), ids[start:start + size], sum(a < 20 for a in ages),
            sum(20 <= a < 30 for a in ages), sum(a >= 30 for a in ages),
            sum(h.user_gender == "M" for h in hits), sum(h.user_gender == "F" for h in hits))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_requests_match_brute_force(spark, which, request):
    tables = request.getfixturevalue(which)
    detail = sales.sale_detail_build(spark, tables).collect()
    reqs = spark.read.parquet(os.path.join(tables, "search_requests.parquet")).collect()
    want = {q.request_id: brute_force(detail, q) for q in reqs}
    got = {r.request_id: (r.total, list(r.page_ids), r.age_under_20, r.age_20_29, r.age_30_up,
                          r.male, r.female)
           for r in sales.sale_search_requests(spark, tables).collect()}
    assert got == want


def day_of_sales(spark, folder, lines, searches):
    """A made-up day on which one order buys red kettles and, last, a blue one."""
    day = "2025-06-01"
    order = image(id=1, user_id=5, province_id=1, create_time=f"{day} 10:00:00")
    bought = [([], image(id=100 + n, order_id=1, sku_id=2 if n == lines - 1 else 1, sku_num=1)) for n in range(lines)]
    user = image(id=5, gender="F", birthday="1990-01-01", user_level=1)
    skus = [(i, 1, None, name, None, None, 3, None, None, 1, None) for i, name in ((1, "Red Kettle"), (2, "Blue Kettle"))]
    return write_tables(spark, folder, skus=skus,
                        binlog=[entry(1, "user_info", "INSERT", [([], user)]), entry(2, "order_info", "INSERT", [([], order)]),
                                entry(3, "order_detail", "INSERT", bought)],
                        searches=[(i, datetime(2025, 6, 2), date and day, *rest) for i, date, *rest in searches])


def test_missing_values_and_repeated_requests(spark, tmp_path):
    tables = day_of_sales(spark, tmp_path, 5, [
        (1, True, None, None, 3), (2, None, "red", 0, 3), (3, True, "RED", 3, None), (4, True, "blue", -1, 9),
        (5, True, "red kettle", 1, 2), (5, True, "red kettle", 1, 2), (6, True, "green", 0, 3)])
    got = sorted((r.request_id, r.total, r.page_ids, r.age_30_up, r.female)
                 for r in sales.sale_search_requests(spark, tables).collect())
    # A request that is logged twice has every hit twice; its page leaves out the first.
    twice = (5, 8, ["100", "101"], 8, 8)
    assert got == [(1, 5, ["100", "101", "102"], 5, 5), (2, 0, [], 0, 0), (3, 4, [], 4, 4), (4, 1, ["104"], 1, 1),
                   twice, twice, (6, 0, [], 0, 0)]


def test_requests_meet_pages_not_all_hits(spark, tmp_path):
    tables = day_of_sales(spark, tmp_path, 60, [(i, True, "red", 0, 2) for i in range(40)])
    answers = sales.sale_search_requests(spark, tables)
    assert {(r.total, *r.page_ids) for r in answers.collect()} == {(59, "100", "101")}
    assert max(counted(answers, "Join", "numOutputRows")) <= 40 * 2
