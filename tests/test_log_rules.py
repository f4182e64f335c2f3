"""Launch dedup, routing, rejects and stamping on hand-made messages."""

import json

import pytest

from rows import event, launch, write_tables
from shoppulse.plans import devices, logs

# 2020-11-05 03:00, 01:30, 01:00, 08:00, 23:59:59.999 UTC, then 2020-11-06.
LAUNCHES = [
    (1, 1604545200000, launch("mid_1", "1", 0)),
    (2, 1604539800000, launch("mid_2", "1", 0)),
    (3, 1604538000000, launch("mid_1", "2", 0)),
    (4, 1604563200000, launch("mid_1", "1", 0)),
    (5, 1604620799999, launch("mid_3", "3", 0)),
    (6, 1604620800000, launch("mid_3", "3", 0)),
    (7, 1604624400000, launch("mid_1", "1", 0)),
    (8, 1604624400000, launch("mid_4", "9", 0)),
    (9, 1604624400000, launch("mid_4", "4", 0)),
    (9, 1604624400000, launch("mid_4", "4", 0)),
]

# Made-up bodies for the test, several deliberately malformed or mistyped.
ODD_BODIES = [
    (20, 1604545200000, None),
    (21, 1604545200000, ""),
    (22, 1604545200000, "   "),
    (23, 1604545200000, "[1]"),
    (24, 1604545200000, "null"),
    (25, 1604545200000, '{"mid": "x", "uid": "1'),
    (26, 1604545200000, '{"type": "startup", "mid": ""}'),
    (27, 1604545200000, '{"type": "startup", "mid": 5}'),
    (28, 1604545200000, '{"type": "startup", "uid": "7"}'),
    (29, 1604545200000, launch("mid_9", "9", 0, type="Startup")),
    (30, 1604545200000, launch("mid_9", "9", 0, type=" startup")),
    (31, 1604545200000, json.dumps({"mid": "mid_9", "ts": 5, "n": {"x": [1, 2]}})),
    (32, 1604545200000, launch(" MID_1 ", "1", 0)),
    (33, 1604545200000, event("mid_9", "view_item", itemid="12", pgid=3, npgid="x")),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("logs"), app_logs=LAUNCHES + ODD_BODIES)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_earliest_launch_per_device_and_day(spark, tables):
    dau = devices.dau_backfill(spark, tables)
    got = _rows(dau, "mid", "log_date", "uid", "log_hour")
    assert got == [
        (" MID_1 ", "2020-11-05", "1", "03"),
        ("mid_1", "2020-11-05", "2", "01"),
        ("mid_1", "2020-11-06", "1", "01"),
        ("mid_2", "2020-11-05", "1", "01"),
        ("mid_3", "2020-11-05", "3", "23"),
        ("mid_3", "2020-11-06", "3", "00"),
        ("mid_4", "2020-11-06", "4", "01"),
    ]


def test_daily_totals_hours_and_new_devices(spark, tables):
    assert devices.dau_total(spark, tables, "2020-11-05").first()["dau"] == 4
    assert devices.dau_total(spark, tables, "2020-11-06").first()["dau"] == 3
    assert devices.dau_total(spark, tables, "2020-11-07").first()["dau"] == 0
    assert devices.dau_total(spark, tables, "2020/11/05").first()["dau"] == 0
    hours = _rows(devices.dau_hourly(spark, tables, "2020-11-05"), "log_hour", "dau")
    assert hours == [("01", 2), ("03", 1), ("23", 1)]
    assert devices.new_devices(spark, tables, "2020-11-05").first()["new_mid"] == 4
    assert devices.new_devices(spark, tables, "2020-11-06").first()["new_mid"] == 1


def test_rejects_and_their_reasons(spark, tables):
    got = dict(_rows(logs.log_rejects(spark, tables), "msg_offset", "reason"))
    assert got == {20: "not_json", 21: "not_json", 22: "not_json", 23: "not_json",
                   24: "not_json", 25: "not_json", 26: "no_mid", 27: "no_mid", 28: "no_mid"}


def test_routing_and_stamp(spark, tables):
    rows = {r["msg_offset"]: r for r in logs.log_collect(spark, tables).collect()}
    assert rows[29]["topic"] == "event" and rows[30]["topic"] == "event"
    assert rows[31]["topic"] == "event"
    assert json.loads(rows[31]["value"]) == {"mid": "mid_9", "ts": 1604545200000,
                                             "n": {"x": [1, 2]}}
    assert rows[28]["topic"] == "startup"
    assert 20 not in rows and 23 not in rows
    assert len(rows) == 9 + 8
    events = {r["msg_offset"]: r for r in logs.event_log_table(spark, tables).collect()}
    assert events[33]["itemid"] == 12 and events[33]["pgid"] == 3 and events[33]["npgid"] is None
    assert set(events) == {29, 30, 31, 33}


def test_days_and_hours_in_another_zone(spark, tables):
    tz = "Asia/Shanghai"
    assert devices.dau_total(spark, tables, "2020-11-05", tz).first()["dau"] == 3
    assert devices.dau_total(spark, tables, "2020-11-06", tz).first()["dau"] == 3
    hours = _rows(devices.dau_hourly(spark, tables, "2020-11-05", tz), "log_hour", "dau")
    assert hours == [("09", 2), ("11", 1)]
    hours = _rows(devices.dau_hourly(spark, tables, "2020-11-06", tz), "log_hour", "dau")
    assert hours == [("07", 1), ("09", 2)]
    assert devices.new_devices(spark, tables, "2020-11-05", tz).first()["new_mid"] == 3
    assert devices.new_devices(spark, tables, "2020-11-06", tz).first()["new_mid"] == 2


def test_numbers_keep_their_digits(spark, tmp_path):
    # Made-up bodies with numbers that a parser would round or shorten.
    long = "12345678901234567890123456789012345678901234"
    bodies = [f'{{"type": "startup", "mid": "m", "vs": 1.50, "uid": {long}, "ts": 3, "x": {{"y": [{long}, "q\\"1"]}}, '
              f'"s": "a\\n\\"b", "n": null, "b": true, "key \\"q\\"": 1e2}}',
              '{"type": "startup", "mid": "m", "vs": "1.50", "uid": -0, "area": {"a": 1.0}}',
              '{"type": "event", "mid": "m", "uid": 2.10, "evid": 7}']
    folder = write_tables(spark, tmp_path, app_logs=[(i, 1604545200000, b) for i, b in enumerate(bodies)])
    assert _rows(logs.parse_startup_logs(spark, folder), "msg_offset", "vs", "uid", "area") == [
        (0, "1.50", long, None), (1, "1.50", "-0", '{"a":1}')]
    assert _rows(logs.event_log_table(spark, folder), "uid", "evid") == [("2.10", "7")]
    for r in logs.log_collect(spark, folder).collect():
        assert json.loads(r["value"]) == json.loads(bodies[r["msg_offset"]]) | {"ts": 1604545200000}
