"""Order images, GMV, lines, users and dashboard reports on hand-made entries."""

import json

import pytest

from rows import entry, image, write_tables
from shoppulse.plans import cdc, orders, reports, sales


def order(id, amount, time, **extra):
    cols = dict(id=id, province_id="1", consignee="A", consignee_tel="13812345678",
                order_status="1001", user_id="u1", total_amount=amount, create_time=time)
    cols.update(extra)
    return image(**cols)


BINLOG = [
    entry(1, None, None, None, entry_type="TRANSACTIONBEGIN"),
    entry(2, "order_info", "INSERT", [([], order("1", "100.10", "2020-11-06 09:15:00")),
                                      ([], order("2", "0.20", "2020/11/06 09:59:59"))]),
    entry(3, "order_info", "INSERT", [([], order("3", "50.00", "2020-11-06 10:00:00"))]),
    entry(3, "order_info", "INSERT", [([], order("3", "50.00", "2020-11-06 10:00:00"))]),
    entry(4, "order_info", "UPDATE", [(order("1", "100.10", "2020-11-06 09:15:00"),
                                       order("1", "999.00", "2020-11-06 09:15:00",
                                             order_status="1002"))]),
    entry(5, "order_info", "DELETE", [(order("2", "0.20", "2020/11/06 09:59:59"), [])]),
    entry(6, "payment_info", "INSERT", [([], order("9", "5.00", "2020-11-06 09:00:00"))]),
    entry(7, "order_info", "INSERT", [([], order("8", "5.00", "2020-11-06 09:00:00"))],
          db="shopdb_archive"),
    entry(8, "order_info", "INSERT", [([], order("", "1.00", "2020-11-06 11:00:00")),
                                      ([], order("5", "1.00", "2020-11-06T11:00:00Z")),
                                      ([], order("6", "abc", "2020-02-30 11:00:00")),
                                      ([], order("7", " 1,234.50", "2020-11-05 23:00:00",
                                                 consignee_tel="12345")),
                                      ([], order("10", " -5.005 ", "2020-11-05 22:00:00",
                                                 consignee_tel=None))]),
    entry(9, "user_info", "INSERT", [([], image(id="u1", gender="M", birthday="2000-11-06",
                                                user_level="3"))]),
    entry(10, "order_detail", "INSERT", [([], image(id="d1", order_id="1", sku_id="100",
                                                    sku_name="Red Kettle", order_price="2.50",
                                                    sku_num="4")),
                                         ([], image(id="d2", order_id="3", sku_id="101",
                                                    sku_name="x", order_price="1",
                                                    sku_num=" 2 ")),
                                         ([], image(id="d3", order_id="404", sku_id="100",
                                                    sku_name="y", order_price="1",
                                                    sku_num="1"))]),
]

SKUS = [(100, 1, 2.5, "Red 100%  Kettle", "", 1.0, 7, 1, "", 1, ""),
        (101, 1, 1.0, "Blue Mug", "", 1.0, None, 1, "", 1, "")]
PROVINCES = [(1, "North", "1", "010", "N"), (2, "South", "1", "020", "S")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    from decimal import Decimal
    skus = [tuple(Decimal(str(v)) if i in (2, 5) and v is not None else v
                  for i, v in enumerate(r)) for r in SKUS]
    return write_tables(spark, tmp_path_factory.mktemp("orders"), binlog=BINLOG, skus=skus,
                        provinces=PROVINCES)


def test_gmv_counts_inserts_once(spark, tables):
    assert orders.gmv_total(spark, tables, "2020-11-06").first()["gmv"] == pytest.approx(150.30)
    hours = {r["create_hour"]: r["gmv"] for r in
             orders.gmv_hourly(spark, tables, "2020-11-06").collect()}
    assert hours == {"09": pytest.approx(100.30), "10": pytest.approx(50.00)}
    assert orders.gmv_total(spark, tables, "2020-11-07").first()["gmv"] is None


def test_parsed_orders_and_rejects(spark, tables):
    rows = {r["id"]: r for r in orders.parse_orders(spark, tables).collect()}
    assert set(rows) == {"1", "2", "3", "7", "10"}
    assert rows["1"]["consignee_tel"] == "*******5678"
    assert rows["7"]["consignee_tel"] == "*******" and rows["7"]["total_amount"] is None
    assert rows["10"]["consignee_tel"] is None
    assert str(rows["10"]["total_amount"]) == "-5.01"
    assert (rows["2"]["create_date"], rows["2"]["create_hour"]) == ("2020-11-06", "09")
    rejects = {(r["entry_id"], r["row_no"]): r["reason"]
               for r in orders.order_rejects(spark, tables).collect()}
    assert rejects == {(8, 1): "no_id", (8, 2): "bad_create_time", (8, 3): "bad_create_time"}


def test_current_state_applies_updates_and_deletes(spark, tables):
    rows = {r["id"]: r for r in cdc.order_current_state(spark, tables).collect()}
    assert "2" not in rows
    assert rows["1"]["order_status"] == "1002" and rows["1"]["applied_entry_id"] == 4


def test_sale_detail_joins_orders_users_and_skus(spark, tables):
    rows = {r["order_detail_id"]: r for r in sales.sale_detail_build(spark, tables).collect()}
    assert set(rows) == {"d1", "d2"}
    assert rows["d1"]["user_age"] == 20 and rows["d1"]["user_gender"] == "M"
    assert rows["d1"]["user_level"] == 3 and rows["d1"]["sku_tm_id"] == "7"
    assert rows["d2"]["sku_num"] == 2 and rows["d2"]["sku_tm_id"] is None
    assert sales.sale_search(spark, tables, "2020-11-06", "100%").count() == 1
    assert sales.sale_search(spark, tables, "2020-11-06", "10_%").count() == 0
    assert sales.sale_search(spark, tables, "2020-11-06", " \tKETTLE  red ").count() == 1
    assert sales.sale_search(spark, tables, "2020-11-06", None).count() == 2
    page = sales.sale_page(spark, tables, "2020-11-06", "", offset=1, size=5).collect()
    assert [(r["row_no"], r["total"], r["order_detail_id"]) for r in page] == [(2, 2, "d2")]
    assert sales.sale_page(spark, tables, "2020-11-06", "", offset=2, size=5).count() == 0
    prov = {r["province_id"]: r["value"] for r in
            sales.province_sales(spark, tables, "2020-11-06").collect()}
    assert prov == {1: 6, 2: 0}


def test_reports_for_a_day_and_an_empty_day(spark, tables):
    chart = reports.hourly_compare_chart(spark, tables, "order_amount", "2020-11-06").collect()
    assert len(chart) == 24
    by_hour = {r["hour"]: (r["yesterday"], r["today"]) for r in chart}
    assert by_hour["09"][1] == pytest.approx(100.30)
    assert by_hour["22"][0] == pytest.approx(-5.01)
    assert reports.hourly_compare_chart(spark, tables, "new_mid", "2020-11-06").count() == 0
    assert reports.hour_map(spark, tables, "dau", "2020-11-06").first()["value_map"] == {}
    tiles = reports.realtime_total(spark, tables, "2020-11-06").orderBy("position").collect()
    assert [(t["id"], t["value"]) for t in tiles][:2] == [("dau", 0.0), ("new_mid", 0.0)]
    payloads = {r["endpoint"]: json.loads(r["payload"])
                for r in reports.report_json(spark, tables, "2020-11-07").collect()}
    assert payloads["realtime-total"] == [{"id": "dau", "name": "新增日活", "value": 0.0},
                                          {"id": "new_mid", "name": "新增设备", "value": 0.0},
                                          {"id": "order_amount", "name": "新增交易额"}]
    assert payloads["realtime-hours-order_amount"]["yesterday"]["09"] == pytest.approx(100.30)
    assert payloads["realtime-hours-dau"] == {"yesterday": {}, "today": {}}


def test_yesterday_honours_leap_years(spark, tables):
    assert reports._yesterday("2020-03-01") == "2020-02-29"
    assert reports._yesterday("2021-01-01") == "2020-12-31"
    assert reports._yesterday("2021/01/01") is None
    assert reports.realtime_hours_gmv(spark, tables, "bad").count() == 0
