"""Build small raw tables, as the collector and capture client would store
them, for tests. All values are made up for the tests."""

from __future__ import annotations

import json
import os

from shoppulse.sources.schemas import APP_LOGS_SCHEMA, BINLOG_SCHEMA

SKU_SCHEMA = ("sku_id bigint, spu_id bigint, price decimal(10,2), sku_name string, "
              "sku_desc string, weight decimal(10,2), tm_id bigint, category3_id bigint, "
              "sku_default_img string, is_sale int, create_time string")
PROVINCE_SCHEMA = "id bigint, name string, region_id string, area_code string, iso_code string"
SEARCH_SCHEMA = ("request_id bigint, requested_at timestamp, query_date string, keyword string, "
                 "start_row int, page_size int")


def launch(mid, uid, ts, **extra):
    body = {"type": "startup", "mid": mid, "uid": uid, "os": "ios", "appid": "shop",
            "area": "north", "ch": "store", "vs": "1.0"}
    body.update(extra)
    return json.dumps(body)


def event(mid, evid, itemid=None, pgid=None, npgid=None, **extra):
    body = {"type": "event", "mid": mid, "uid": "u1", "os": "ios", "appid": "shop",
            "area": "north", "evid": evid, "itemid": itemid, "pgid": pgid, "npgid": npgid}
    body.update(extra)
    return json.dumps(body)


def image(**cols):
    """A row image as name/value pairs; None values are SQL NULL."""
    return [{"name": k, "value": None if v is None else str(v)} for k, v in cols.items()]


def entry(entry_id, table, event_type, rows, db="shopdb", exec_ms=0, entry_type="ROWDATA"):
    changes = None
    if rows is not None:
        changes = [{"before": b, "after": a} for b, a in rows]
    return (entry_id, "binlog.000001", entry_id, exec_ms, entry_type, db, table, event_type,
            changes)


def write_tables(spark, folder, app_logs=None, binlog=None, skus=None, provinces=None,
                 searches=None):
    """Write the given rows as <folder>/<table>.parquet and return folder.
    App-log rows may omit the collector: (msg_offset, recv_ms, body)."""
    if app_logs:
        app_logs = [(r[0], r[1], "col-01", r[2]) if len(r) == 3 else r for r in app_logs]
    specs = [("app_logs", app_logs, APP_LOGS_SCHEMA), ("binlog_entries", binlog, BINLOG_SCHEMA),
             ("sku_info", skus, SKU_SCHEMA), ("base_province", provinces, PROVINCE_SCHEMA),
             ("search_requests", searches, SEARCH_SCHEMA)]
    for name, rows, schema in specs:
        df = spark.createDataFrame(rows or [], schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)
