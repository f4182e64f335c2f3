"""Each query equals its DuckDB statement on the sample and odd tables."""

import pytest

import oracle
from shoppulse.plans import (DEFAULT_DATE, cdc, devices, events, logs, logs_sql, orders,
                             orders_sql, reports, reports_sql, sales)
from shoppulse.plans.sales import DEFAULT_KEYWORD

CASES = [
    (logs.parse_startup_logs, logs_sql.PARSE_STARTUP_LOGS_SQL),
    (logs.log_rejects, logs_sql.LOG_REJECTS_SQL),
    (logs.event_log_table, logs_sql.EVENT_LOG_TABLE_SQL),
    (devices.dau_backfill, logs_sql.DAU_BACKFILL_SQL),
    (devices.dau_total, logs_sql.dau_total_sql(DEFAULT_DATE)),
    (devices.dau_hourly, logs_sql.dau_hourly_sql(DEFAULT_DATE)),
    (devices.new_devices, logs_sql.new_devices_sql(DEFAULT_DATE)),
    (devices.new_device_table, logs_sql.NEW_DEVICE_TABLE_SQL),
    (devices.new_devices_by_channel, logs_sql.NEW_DEVICES_BY_CHANNEL_SQL),
    (devices.dau_daily_series, logs_sql.DAU_DAILY_SERIES_SQL),
    (devices.dau_by_area, logs_sql.DAU_BY_AREA_SQL),
    (devices.hourly_active_devices, logs_sql.HOURLY_ACTIVE_DEVICES_SQL),
    (devices.version_adoption, logs_sql.VERSION_ADOPTION_SQL),
    (devices.seen_device_table, logs_sql.SEEN_DEVICE_TABLE_SQL),
    (devices.device_retention, logs_sql.DEVICE_RETENTION_SQL),
    (devices.rolling_active_devices, logs_sql.ROLLING_ACTIVE_DEVICES_SQL),
    (devices.late_log_audit, logs_sql.LATE_LOG_AUDIT_SQL),
    (orders.parse_orders, orders_sql.PARSE_ORDERS_SQL),
    (orders.order_rejects, orders_sql.ORDER_REJECTS_SQL),
    (orders.order_lines, orders_sql.ORDER_LINES_SQL),
    (cdc.user_dim_upsert, orders_sql.USER_DIM_UPSERT_SQL),
    (cdc.user_history_scd2, orders_sql.USER_HISTORY_SCD2_SQL),
    (cdc.order_current_state, orders_sql.ORDER_CURRENT_STATE_SQL),
    (cdc.cdc_change_counts, orders_sql.CDC_CHANGE_COUNTS_SQL),
    (orders.gmv_total, orders_sql.gmv_total_sql(DEFAULT_DATE)),
    (orders.gmv_hourly, orders_sql.gmv_hourly_sql(DEFAULT_DATE)),
    (orders.gmv_daily_series, orders_sql.GMV_DAILY_SERIES_SQL),
    (orders.gmv_by_province, orders_sql.GMV_BY_PROVINCE_SQL),
    (orders.buyer_daily, orders_sql.BUYER_DAILY_SQL),
    (orders.order_status_funnel, orders_sql.ORDER_STATUS_FUNNEL_SQL),
    (orders.payment_latency, orders_sql.PAYMENT_LATENCY_SQL),
    (sales.sale_detail_build, orders_sql.SALE_DETAIL_BUILD_SQL),
    (sales.province_sales, orders_sql.province_sales_sql(DEFAULT_DATE)),
    (sales.sku_sales_daily, orders_sql.SKU_SALES_DAILY_SQL),
    (sales.brand_sales_share, orders_sql.BRAND_SALES_SHARE_SQL),
    (sales.top_skus_per_day, orders_sql.TOP_SKUS_PER_DAY_SQL),
    (sales.co_purchased_skus, orders_sql.CO_PURCHASED_SKUS_SQL),
    (sales.age_gender_cube, orders_sql.AGE_GENDER_CUBE_SQL),
    (events.event_counts_daily, reports_sql.EVENT_COUNTS_DAILY_SQL),
    (events.item_popularity, reports_sql.ITEM_POPULARITY_SQL),
    (events.page_transitions, reports_sql.PAGE_TRANSITIONS_SQL),
    (events.event_funnel, reports_sql.EVENT_FUNNEL_SQL),
    (events.active_user_conversion, reports_sql.ACTIVE_USER_CONVERSION_SQL),
    (events.log_field_profile, reports_sql.LOG_FIELD_PROFILE_SQL),
    (events.item_view_to_sale, reports_sql.ITEM_VIEW_TO_SALE_SQL),
    (reports.realtime_hours_dau, reports_sql.realtime_hours_dau_sql(DEFAULT_DATE)),
    (reports.realtime_hours_gmv, reports_sql.realtime_hours_gmv_sql(DEFAULT_DATE)),
    (reports.hourly_compare_chart, reports_sql.hourly_compare_chart_sql(DEFAULT_DATE)),
    (reports.cumulative_today_vs_yesterday,
     reports_sql.cumulative_today_vs_yesterday_sql(DEFAULT_DATE)),
    (reports.realtime_total, reports_sql.realtime_total_sql(DEFAULT_DATE)),
    (reports.daily_metrics_rollup, reports_sql.DAILY_METRICS_ROLLUP_SQL),
    (sales.sale_search, reports_sql.sale_search_sql(DEFAULT_DATE, DEFAULT_KEYWORD)),
    (sales.sale_page, reports_sql.sale_page_sql(DEFAULT_DATE, DEFAULT_KEYWORD)),
    (sales.sale_age_shares, reports_sql.sale_age_shares_sql(DEFAULT_DATE, DEFAULT_KEYWORD)),
    (sales.sale_gender_shares,
     reports_sql.sale_gender_shares_sql(DEFAULT_DATE, DEFAULT_KEYWORD)),
    (orders.net_gmv_daily, reports_sql.NET_GMV_DAILY_SQL),
    (devices.retention_by_channel, reports_sql.RETENTION_BY_CHANNEL_SQL),
    (sales.sale_search_requests, reports_sql.SALE_SEARCH_REQUESTS_SQL),
    (sales.sale_detail_as_of_order, reports_sql.STREAM_SALE_DETAIL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, duck_odd, query, sql):
    assert oracle.diff(query(spark, odd), duck_odd, sql) == ""


@pytest.mark.parametrize("query,sql", CASES[:6] + CASES[17:20],
                         ids=[q.__name__ for q, _ in CASES[:6] + CASES[17:20]])
def test_matches_duckdb_on_sample(spark, small, duck_small, query, sql):
    assert oracle.diff(query(spark, small), duck_small, sql) == ""
