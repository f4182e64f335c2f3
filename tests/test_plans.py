"""Plan checks: date filters reach the scan, columns are pruned and no
Python UDF sits in a query plan."""

from shoppulse.plans import devices, orders, reports, sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_parquet_scan(spark, small):
    text = plan(devices.dau_total(spark, small, "2025-06-07"))
    assert "PushedFilters: [IsNotNull(recv_ms), GreaterThanOrEqual(recv_ms," in text
    assert "ReadSchema: struct<recv_ms:bigint,body:string>" in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan(orders.gmv_total(spark, small))
    assert "ReadSchema: struct<entry_id:bigint,exec_ms:bigint,entry_type:string" in text
    assert "log_file" not in text


def test_no_python_udfs(spark, small):
    for df in (devices.dau_backfill(spark, small), sales.sale_detail_build(spark, small),
               reports.report_json(spark, small), sales.sale_search_requests(spark, small)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
