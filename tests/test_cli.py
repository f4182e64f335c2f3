"""The command line runs queries, batch jobs and streams."""

import os

from shoppulse.__main__ import main
from shoppulse.catalog import all_queries


def test_catalog_lists_queries():
    names = all_queries()
    assert {"dau_total", "parse_orders", "sale_search", "hourly_compare_chart"} <= set(names)


def test_query_batch_and_stream(spark, small, tmp_path, capsys):
    assert main(["query", "dau_total", "--tables", small, "--param", "date=2025-06-07"]) == 0
    assert "dau" in capsys.readouterr().out
    out = str(tmp_path / "dau")
    assert main(["batch", "backfill-dau", "--tables", small, "--output", out]) == 0
    assert any(n.startswith("log_date=") for n in os.listdir(out))
    stream_out = str(tmp_path / "orders")
    assert main(["stream", "orders", "--input", os.path.join(small, "binlog_entries*.parquet"),
                 "--output", stream_out, "--checkpoint", str(tmp_path / "ckpt"),
                 "--trigger", "available_now"]) == 0
    assert any(n.startswith("create_date=") for n in os.listdir(os.path.join(stream_out,
                                                                             "orders")))
