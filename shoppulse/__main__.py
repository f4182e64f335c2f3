"""Command line: run a streaming job, a batch job or a query.

    python -m shoppulse stream dau --input IN --output OUT --checkpoint CKPT
    python -m shoppulse batch backfill-dau --tables DIR --output OUT
    python -m shoppulse query dau_total --tables DIR --param date=2025-06-07

Streams run until stopped, in 5-second micro-batches by default;
``--trigger available_now`` drains the input and exits.
"""

from __future__ import annotations

import argparse
import sys

from shoppulse.session import build_session
from shoppulse.streaming import cdc as scdc
from shoppulse.streaming import abuse, live
from shoppulse.streaming import logs as slogs
from shoppulse.streaming import sales as ssales
from shoppulse.streaming.common import DEFAULT_TRIGGER, await_all

STREAMS = {
    "collect": lambda s, a: slogs.run_log_collector(s, a.input, a.output, a.checkpoint,
                                                    a.trigger, a.max_files),
    "dau": lambda s, a: slogs.run_dau_stream(s, a.input, a.output, a.checkpoint, a.trigger,
                                             a.max_files),
    "daily-dedup": lambda s, a: slogs.run_stream_daily_dedup(
        s, a.input, a.output, a.checkpoint, a.lateness, a.trigger, a.max_files),
    "event-windows": lambda s, a: slogs.run_event_counts_windowed(
        s, a.input, a.output, a.checkpoint, trigger=a.trigger, max_files_per_trigger=a.max_files),
    "coupon-abuse": lambda s, a: abuse.run_coupon_abuse(s, a.input, a.output, a.checkpoint, trigger=a.trigger,
                                                        max_files_per_trigger=a.max_files),
    "tables": lambda s, a: live.run_table_keepers(s, a.output, a.checkpoint, a.trigger, a.max_files),
    "publish": lambda s, a: live.run_publishers(s, a.input, a.changes, a.output, a.checkpoint, a.trigger,
                                                a.max_files),
    "relay": lambda s, a: scdc.run_cdc_order_relay(s, a.input, a.output, a.checkpoint, a.trigger,
                                                   a.format, a.max_files),
    "orders": lambda s, a: scdc.run_order_stream(s, a.input, a.output, a.checkpoint, a.trigger,
                                                 a.format, a.max_files),
    "gmv-hourly": lambda s, a: scdc.run_stream_gmv_hourly(s, a.input, a.output, a.checkpoint,
                                                          a.trigger, a.format, a.max_files),
    "sale-detail": lambda s, a: ssales.run_stream_sale_detail(
        s, a.input, a.output, a.checkpoint, a.tables, a.trigger, a.max_files),
}


def _batch_jobs():
    from shoppulse.plans import cdc, jobs, restore, warehouse
    return {
        "warehouse": lambda s, a: warehouse.build_warehouse(s, a.tables, a.output),
        "restore": lambda s, a: restore.restore_database(cdc.entries(s, a.tables), a.output),
        "backfill-dau": lambda s, a: jobs.backfill_dau(s, a.tables, a.output),
        "log-rejects": lambda s, a: jobs.quarantine_log_rejects(s, a.tables, a.output),
        "order-rejects": lambda s, a: jobs.quarantine_order_rejects(s, a.tables, a.output),
        "event-table": lambda s, a: jobs.write_event_table(s, a.tables, a.output,
                                                           a.output + "_quarantine"),
        "sale-detail": lambda s, a: jobs.write_sale_detail(s, a.tables, a.output),
        "users": lambda s, a: jobs.upsert_users(s, a.tables, a.output),
        "order-state": lambda s, a: jobs.upsert_order_state(s, a.tables, a.output),
    }


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="shoppulse")
    sub = p.add_subparsers(dest="mode", required=True)
    st = sub.add_parser("stream")
    st.add_argument("job", choices=sorted(STREAMS))
    st.add_argument("--input", help="folder of raw messages or change entries; not for 'tables'")
    st.add_argument("--changes", help="folder of change entries (publish)")
    st.add_argument("--output", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--tables", help="raw-table folder (SKU catalogue for sale-detail)")
    st.add_argument("--trigger", default=DEFAULT_TRIGGER)
    st.add_argument("--format", default="parquet", choices=["parquet", "json"])
    st.add_argument("--max-files", type=int, default=None)
    st.add_argument("--lateness", default="2 hours")
    bt = sub.add_parser("batch")
    bt.add_argument("job", choices=sorted(_batch_jobs()))
    bt.add_argument("--tables", required=True)
    bt.add_argument("--output", required=True)
    qr = sub.add_parser("query")
    qr.add_argument("name")
    qr.add_argument("--tables", required=True)
    qr.add_argument("--param", action="append", default=[], help="name=value")
    qr.add_argument("--rows", type=int, default=50)
    args = p.parse_args(argv)

    spark = build_session("shoppulse")
    if args.mode == "stream":
        await_all(STREAMS[args.job](spark, args))
    elif args.mode == "batch":
        _batch_jobs()[args.job](spark, args)
    else:
        from shoppulse.catalog import all_queries
        params = dict(kv.split("=", 1) for kv in args.param)
        for key in ("m", "offset", "size", "min_orders", "k"):
            if key in params:
                params[key] = int(params[key])
        all_queries()[args.name](spark, args.tables, **params).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
