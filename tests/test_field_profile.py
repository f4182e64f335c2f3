"""The field profile counts each message once, however its copies lie."""

import json

from executed import counted
from rows import write_tables
from shoppulse.plans import events


def profile(df):
    return {(r.topic, r.field): (r.messages, r.nulls, r.strings, r.numbers, r.others) for r in df.collect()}


def test_copies_and_offsets_far_apart(spark, tmp_path):
    # Made-up messages; the last two are copies of the first two.
    bodies = {-1: {"mid": "m1", "type": "startup"}, 63: {"mid": None, "Mid ": 1.5}, 64: {"mid": 7, "x": [1]},
              2**53: {"mid": "m2"}, 2**53 + 1: {"mid": "m3"}, 2**63 - 1: {"mid": True, "x": {"y": 1}}, None: {"mid": "m4"}}
    logs = [(offset, 0, json.dumps(body)) for offset, body in bodies.items()]
    tables = write_tables(spark, tmp_path, app_logs=[*logs, *logs[:2], (5, 0, None), (6, 0, "[1]"), (7, 0, "{}")])
    assert profile(events.log_field_profile(spark, tables)) == {
        ("startup", "mid"): (1, 0, 1, 0, 0), ("startup", "type"): (1, 0, 1, 0, 0), ("event", "Mid "): (1, 0, 0, 1, 0),
        ("event", "mid"): (6, 1, 3, 1, 1), ("event", "x"): (2, 0, 0, 0, 2)}


def test_rows_held_do_not_grow_with_every_field_of_every_message(spark, tmp_path):
    body = json.dumps({f"field{i}": i for i in range(10)})
    tables = write_tables(spark, tmp_path, app_logs=[(n, 0, body) for n in range(640)])
    fields = events.log_field_profile(spark, tables)
    assert set(profile(fields).values()) == {(640, 0, 0, 640, 0)}
    assert max(counted(fields, "Exchange", "shuffleRecordsWritten")) <= 640
