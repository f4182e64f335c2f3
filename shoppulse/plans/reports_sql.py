"""DuckDB statements that state what the event, dashboard, search and
streaming queries return, as independent checks of the Spark plans."""

from shoppulse.plans.logs_sql import EVENTS_CTE, LAUNCHES_CTE
from shoppulse.plans.orders_sql import ORDERS_CTE, SALES_CTE

EVENT_COUNTS_DAILY_SQL = "WITH " + EVENTS_CTE + """
SELECT log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices
FROM events GROUP BY log_date, evid"""

ITEM_POPULARITY_SQL = "WITH " + EVENTS_CTE + """
SELECT log_date, itemid, count(*) FILTER (WHERE evid = 'view_item') AS views,
       count(*) FILTER (WHERE evid = 'add_cart') AS carts,
       count(*) FILTER (WHERE evid = 'favorite') AS favorites, count(DISTINCT mid) AS devices
FROM events WHERE itemid IS NOT NULL AND evid IN ('view_item', 'add_cart', 'favorite')
GROUP BY log_date, itemid"""

PAGE_TRANSITIONS_SQL = "WITH " + EVENTS_CTE + """
SELECT pgid, npgid, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM events WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY pgid, npgid"""

EVENT_FUNNEL_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT * FROM events WHERE itemid IS NOT NULL),
v AS (SELECT DISTINCT log_date, mid FROM e WHERE evid = 'view_item'),
c AS (SELECT DISTINCT a.log_date, a.mid FROM e a JOIN e b
        ON a.log_date = b.log_date AND a.mid = b.mid AND a.itemid = b.itemid
       WHERE a.evid = 'view_item' AND b.evid = 'add_cart' AND b.ts >= a.ts)
SELECT v.log_date, count(*) AS viewers, count(c.mid) AS converted, count(c.mid) / count(*) AS rate
FROM v LEFT JOIN c USING (log_date, mid) GROUP BY v.log_date"""

ACTIVE_USER_CONVERSION_SQL = ("WITH " + LAUNCHES_CTE + "," + ORDERS_CTE + """,
act AS (SELECT DISTINCT log_date, uid FROM launches WHERE uid IS NOT NULL AND uid <> ''),
buy AS (SELECT DISTINCT create_date AS log_date, user_id AS uid FROM orders)
SELECT a.log_date, count(*) AS active_users, count(b.uid) AS buyers, count(b.uid) / count(*) AS rate
FROM act a LEFT JOIN buy b USING (log_date, uid) GROUP BY a.log_date""")

LOG_FIELD_PROFILE_SQL = """
WITH msgs AS (
  SELECT DISTINCT msg_offset, body::JSON AS j FROM app_logs
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
routed AS (
  SELECT msg_offset, j, CASE WHEN json_type(j, '$.type') = 'VARCHAR'
                             AND json_extract_string(j, '$.type') = 'startup'
                        THEN 'startup' ELSE 'event' END AS topic FROM msgs
),
fields AS (
  SELECT msg_offset, topic, k AS field, json_type(json_extract(j, '$."' || k || '"')) AS t
  FROM routed, unnest(json_keys(j)) AS u(k)
)
SELECT topic, field, count(*) AS messages, count(*) FILTER (WHERE t = 'NULL') AS nulls,
       count(*) FILTER (WHERE t = 'VARCHAR') AS strings,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS numbers,
       count(*) FILTER (WHERE t IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS others
FROM fields GROUP BY topic, field"""


def realtime_hours_dau_sql(date: str) -> str:
    return "WITH " + LAUNCHES_CTE + f"""
SELECT CASE WHEN log_date = '{date}' THEN 'today' ELSE 'yesterday' END AS day,
       log_hour AS hour, count(*) AS value
FROM dau WHERE log_date IN ('{date}', strftime(DATE '{date}' - 1, '%Y-%m-%d'))
GROUP BY 1, 2"""


def realtime_hours_gmv_sql(date: str) -> str:
    return "WITH " + ORDERS_CTE + f"""
SELECT CASE WHEN create_date = '{date}' THEN 'today' ELSE 'yesterday' END AS day,
       create_hour AS hour, sum(total_amount)::DOUBLE AS value
FROM orders WHERE create_date IN ('{date}', strftime(DATE '{date}' - 1, '%Y-%m-%d'))
GROUP BY 1, 2"""


def hourly_compare_chart_sql(date: str) -> str:
    return "WITH h AS (" + realtime_hours_dau_sql(date) + """)
SELECT lpad(i::VARCHAR, 2, '0') AS hour,
       coalesce(sum(value) FILTER (WHERE day = 'yesterday'), 0)::DOUBLE AS yesterday,
       coalesce(sum(value) FILTER (WHERE day = 'today'), 0)::DOUBLE AS today
FROM range(24) r(i) LEFT JOIN h ON h.hour = lpad(i::VARCHAR, 2, '0') GROUP BY i"""


def cumulative_today_vs_yesterday_sql(date: str) -> str:
    return ("WITH d AS (" + hourly_compare_chart_sql(date) + "), g AS (SELECT * FROM (WITH h AS ("
            + realtime_hours_gmv_sql(date) + """)
SELECT lpad(i::VARCHAR, 2, '0') AS hour,
       coalesce(sum(value) FILTER (WHERE day = 'yesterday'), 0)::DOUBLE AS yesterday,
       coalesce(sum(value) FILTER (WHERE day = 'today'), 0)::DOUBLE AS today
FROM range(24) r(i) LEFT JOIN h ON h.hour = lpad(i::VARCHAR, 2, '0') GROUP BY i)),
run AS (
  SELECT d.hour,
         sum(d.today) OVER w AS dt, sum(d.yesterday) OVER w AS dy,
         sum(g.today) OVER w AS gt, sum(g.yesterday) OVER w AS gy
  FROM d JOIN g USING (hour)
  WINDOW w AS (ORDER BY d.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT hour, dt AS dau_today, dy AS dau_yesterday, dt - dy AS dau_change, gt AS gmv_today,
       gy AS gmv_yesterday, CASE WHEN gy <> 0 THEN gt / gy END AS gmv_ratio FROM run""")


def realtime_total_sql(date: str) -> str:
    return "WITH " + LAUNCHES_CTE + "," + ORDERS_CTE + f"""
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name,
       (SELECT count(DISTINCT mid) FROM launches WHERE log_date = '{date}')::DOUBLE AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备', (SELECT count(*) FROM (SELECT mid, min(log_date) d
       FROM launches GROUP BY mid) WHERE d = '{date}')::DOUBLE
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       (SELECT sum(total_amount) FROM orders WHERE create_date = '{date}')::DOUBLE"""


DAILY_METRICS_ROLLUP_SQL = "WITH " + LAUNCHES_CTE + "," + SALES_CTE + """,
firsts AS (SELECT d AS day, count(*) AS new_mid FROM
           (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid) GROUP BY d),
logd AS (SELECT log_date AS day, count(DISTINCT mid) AS dau, count(*) AS launches
         FROM launches GROUP BY 1),
ord AS (SELECT create_date AS day, count(*) AS orders, sum(total_amount)::DOUBLE AS gmv
        FROM orders GROUP BY 1),
buy AS (SELECT create_date AS day, count(DISTINCT user_id) AS buyers FROM orders
        WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1),
units AS (SELECT dt AS day, sum(sku_num) AS units FROM sale GROUP BY 1),
days AS (SELECT day FROM logd UNION SELECT day FROM ord)
SELECT days.day, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid,
       coalesce(launches, 0) AS launches, coalesce(orders, 0) AS orders, gmv,
       coalesce(buyers, 0) AS buyers, coalesce(units, 0)::BIGINT AS units
FROM days LEFT JOIN logd USING (day) LEFT JOIN firsts USING (day) LEFT JOIN ord USING (day)
LEFT JOIN buy USING (day) LEFT JOIN units USING (day)"""


def _hits(date: str, keyword: str) -> str:
    kw = keyword.replace("'", "''")
    return "WITH " + SALES_CTE + f""",
terms AS (SELECT list_filter(regexp_split_to_array(lower('{kw}'), '[ \\t\\n\\r\\f\\v]+'),
                             lambda t: t <> '') AS ts),
hits AS (
  SELECT sale.* FROM sale, terms WHERE dt = '{date}'
    AND (len(ts) = 0 OR coalesce(list_bool_and(list_transform(ts,
         lambda t: contains(lower(sku_name), t))), false))
)
"""


def sale_search_sql(date: str, keyword: str) -> str:
    return _hits(date, keyword) + "SELECT * FROM hits"


def sale_page_sql(date: str, keyword: str, offset: int = 0, size: int = 20) -> str:
    return _hits(date, keyword) + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_detail_id) AS row_no, count(*) OVER () AS total, *
  FROM hits) WHERE row_no > {max(offset, 0)} AND row_no <= {max(offset, 0) + max(size, 0)}"""


def sale_age_shares_sql(date: str, keyword: str) -> str:
    return _hits(date, keyword) + """,
b AS (SELECT count(*) FILTER (WHERE user_age < 20) AS b1,
             count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) AS b2,
             count(*) FILTER (WHERE user_age >= 30) AS b3 FROM hits)
SELECT position::INTEGER AS position, name, value,
       CASE WHEN sum(value) OVER () > 0 THEN value * 100.0 / sum(value) OVER () END AS pct
FROM (SELECT 1 AS position, '20岁以下' AS name, b1 AS value FROM b UNION ALL
      SELECT 2, '20-30岁', b2 FROM b UNION ALL SELECT 3, '30岁以上', b3 FROM b)"""


def sale_gender_shares_sql(date: str, keyword: str) -> str:
    return _hits(date, keyword) + """,
b AS (SELECT count(*) FILTER (WHERE user_gender = 'M') AS g1,
             count(*) FILTER (WHERE user_gender = 'F') AS g2 FROM hits)
SELECT position::INTEGER AS position, name, value,
       CASE WHEN sum(value) OVER () > 0 THEN value * 100.0 / sum(value) OVER () END AS pct
FROM (SELECT 1 AS position, '男' AS name, g1 AS value FROM b UNION ALL
      SELECT 2, '女', g2 FROM b)"""


ITEM_VIEW_TO_SALE_SQL = "WITH " + EVENTS_CTE + "," + SALES_CTE + """,
v AS (SELECT log_date AS day, itemid::BIGINT AS sku_id,
             count(*) FILTER (WHERE evid = 'view_item') AS views
      FROM events WHERE itemid IS NOT NULL AND evid IN ('view_item', 'add_cart', 'favorite')
      GROUP BY 1, 2),
u AS (SELECT dt AS day, TRY_CAST(sku_id AS BIGINT) AS sku_id,
             coalesce(sum(sku_num), 0)::BIGINT AS units
      FROM sale WHERE TRY_CAST(sku_id AS BIGINT)::VARCHAR = sku_id GROUP BY 1, 2)
SELECT coalesce(v.day, u.day) AS day, coalesce(v.sku_id, u.sku_id) AS sku_id,
       coalesce(views, 0) AS views, coalesce(units, 0) AS units,
       CASE WHEN coalesce(views, 0) > 0 THEN coalesce(units, 0) / views END AS units_per_view
FROM v FULL OUTER JOIN u ON v.day = u.day AND v.sku_id = u.sku_id"""

STREAM_GMV_HOURLY_SQL = "WITH " + ORDERS_CTE + """
SELECT create_date, create_hour, count(*) AS orders, sum(total_amount)::DOUBLE AS gmv
FROM orders GROUP BY 1, 2"""

STREAM_EVENT_COUNTS_WINDOWED_SQL = "WITH " + EVENTS_CTE + """
SELECT time_bucket(INTERVAL 10 MINUTE, epoch_ms(ts)) AS window_start, evid, count(*) AS events
FROM events GROUP BY 1, 2"""

NET_GMV_DAILY_SQL = "WITH " + ORDERS_CTE + """,
lost AS (
  SELECT DISTINCT (list_filter(CASE WHEN event_type = 'DELETE' THEN rc.before ELSE rc.after END,
                               lambda x: x.name = 'id'))[1].value AS id
  FROM changes WHERE table_name = 'order_info'
    AND (event_type = 'DELETE' OR (event_type IN ('INSERT', 'UPDATE') AND
         (list_filter(rc.after, lambda x: x.name = 'order_status'))[1].value = '1003'))
)
SELECT create_date, count(*) AS orders, count(l.id) AS lost_orders,
       sum(coalesce(total_amount, 0))::DOUBLE AS gmv,
       sum(CASE WHEN l.id IS NOT NULL THEN coalesce(total_amount, 0) ELSE 0 END)::DOUBLE AS lost_gmv,
       sum(CASE WHEN l.id IS NULL THEN coalesce(total_amount, 0) ELSE 0 END)::DOUBLE AS net_gmv
FROM orders o LEFT JOIN lost l USING (id) GROUP BY create_date"""

RETENTION_BY_CHANNEL_SQL = "WITH " + LAUNCHES_CTE + """,
first AS (SELECT mid, log_date::DATE AS cday, ch FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST,
    area NULLS FIRST, os NULLS FIRST, ch NULLS FIRST, vs NULLS FIRST) AS rn FROM launches)
  WHERE rn = 1),
act AS (SELECT DISTINCT mid, log_date::DATE AS day FROM launches),
last AS (SELECT max(day) AS last_day FROM act)
SELECT strftime(f.cday, '%Y-%m-%d') AS cohort_date, f.ch, count(DISTINCT f.mid) AS new_mid,
  CASE WHEN f.cday + 1 <= any_value(last_day)
       THEN count(DISTINCT a.mid) FILTER (WHERE a.day = f.cday + 1) END AS d1,
  CASE WHEN f.cday + 7 <= any_value(last_day)
       THEN count(DISTINCT a.mid) FILTER (WHERE a.day = f.cday + 7) END AS d7
FROM first f CROSS JOIN last LEFT JOIN act a ON a.mid = f.mid AND a.day IN (f.cday + 1, f.cday + 7)
GROUP BY f.cday, f.ch"""

SALE_SEARCH_REQUESTS_SQL = "WITH " + SALES_CTE + """,
req AS (
  SELECT request_id, query_date, start_row, page_size,
         list_filter(regexp_split_to_array(lower(coalesce(keyword, '')), '[ \\t\\n\\r\\f\\v]+'),
                     lambda t: t <> '') AS ts
  FROM search_requests
),
hits AS (
  SELECT r.request_id, s.order_detail_id, s.user_age, s.user_gender
  FROM req r JOIN sale s ON s.dt = r.query_date
  WHERE len(r.ts) = 0 OR coalesce(list_bool_and(list_transform(r.ts,
        lambda t: contains(lower(s.sku_name), t))), false)
),
agg AS (
  SELECT request_id, count(*) AS total, list_sort(list(order_detail_id)) AS ids,
         count(*) FILTER (WHERE user_age < 20) AS age_under_20,
         count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) AS age_20_29,
         count(*) FILTER (WHERE user_age >= 30) AS age_30_up,
         count(*) FILTER (WHERE user_gender = 'M') AS male,
         count(*) FILTER (WHERE user_gender = 'F') AS female
  FROM hits GROUP BY request_id
)
SELECT r.request_id, coalesce(a.total, 0) AS total,
       CASE WHEN coalesce(r.page_size, 0) <= 0 OR a.ids IS NULL THEN []::VARCHAR[]
            ELSE list_slice(a.ids, greatest(coalesce(r.start_row, 0), 0) + 1,
                            greatest(coalesce(r.start_row, 0), 0) + r.page_size) END AS page_ids,
       coalesce(a.age_under_20, 0) AS age_under_20, coalesce(a.age_20_29, 0) AS age_20_29,
       coalesce(a.age_30_up, 0) AS age_30_up, coalesce(a.male, 0) AS male,
       coalesce(a.female, 0) AS female
FROM req r LEFT JOIN agg a USING (request_id)"""

STREAM_SALE_DETAIL_SQL = "WITH " + SALES_CTE + """,
as_of AS (
  SELECT o.id AS order_id, u.event_type, u.gender, u.birthday, u.user_level
  FROM orders_e o JOIN user_changes u ON u.id = o.user_id AND u.entry_id < o.entry_id
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY u.entry_id DESC, u.row_no DESC) = 1
),
prof AS (SELECT order_id, CASE WHEN event_type <> 'DELETE' THEN gender END AS gender,
                CASE WHEN event_type <> 'DELETE' THEN birthday END AS birthday,
                CASE WHEN event_type <> 'DELETE' THEN user_level END AS user_level FROM as_of)
SELECT l.order_detail_id, l.order_id, o.user_id, l.sku_id, p.gender AS user_gender,
  CASE WHEN regexp_full_match(p.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(p.birthday, '%Y-%m-%d') IS NOT NULL THEN
    (year(o.create_date::DATE) - year(p.birthday::DATE)
     - CASE WHEN month(o.create_date::DATE) * 100 + day(o.create_date::DATE)
                 < month(p.birthday::DATE) * 100 + day(p.birthday::DATE) THEN 1 ELSE 0 END)::INTEGER
  END AS user_age,
  CASE WHEN regexp_full_match(regexp_replace(p.user_level, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(p.user_level, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS user_level,
  s.price::DECIMAL(16,2) AS sku_price, s.sku_name, s.tm_id::VARCHAR AS sku_tm_id,
  l.sku_num, o.province_id, o.create_date AS dt
FROM lines l JOIN orders_e o ON o.id = l.order_id
LEFT JOIN prof p ON p.order_id = l.order_id
LEFT JOIN sku_info s ON s.sku_id::VARCHAR = l.sku_id"""
