"""DuckDB statements that state what the change-feed queries return.

They run over views named after the raw tables and serve as independent
checks of the Spark plans in ``cdc``, ``orders`` and ``sales``.
"""

_ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                 "order_status", "payment_way", "user_id", "img_url", "total_amount",
                 "expire_time", "delivery_address", "create_time", "operate_time",
                 "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
_USER_FIELDS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "head_img",
                "user_level", "birthday", "gender", "create_time", "operate_time"]
_LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time"]


def _get(img: str, name: str) -> str:
    return f"(list_filter({img}, lambda x: x.name = '{name}'))[1].value"


def _dec(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(16,2)) END")


def _int(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


_DUPS = "len(list_distinct(list_transform({i}, lambda x: x.name))) < len({i})"

CHANGES_CTE = """
entries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM binlog_entries) WHERE rn = 1
),
changes AS (
  SELECT entry_id, exec_ms, table_name, event_type,
         generate_subscripts(row_changes, 1) AS row_no, unnest(row_changes) AS rc
  FROM entries WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb'
)
"""

_VALID_TIME = ("coalesce(regexp_full_match(create_time, "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|"
               "[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
               "AND try_strptime(replace(substr(create_time, 1, 10), '/', '-'), '%Y-%m-%d') "
               "IS NOT NULL, false)")

ORDERS_CTE = CHANGES_CTE + """,
images AS (
  SELECT entry_id, exec_ms, row_no, """ + ", ".join(
    f"{_get('rc.after', f)} AS {f}" for f in _ORDER_FIELDS) + """
  FROM changes WHERE table_name = 'order_info' AND event_type = 'INSERT'
    AND NOT (""" + _DUPS.format(i="rc.after") + """)
),
judged AS (
  SELECT *, CASE WHEN id IS NULL OR id = '' THEN 'no_id'
                 WHEN NOT """ + _VALID_TIME + """ THEN 'bad_create_time' END AS reason
  FROM images
),
orders_all AS (
  SELECT entry_id, exec_ms, row_no, """ + ", ".join(
    _dec(f) + " AS total_amount" if f == "total_amount" else
    "CASE WHEN consignee_tel IS NULL THEN NULL ELSE '*******' || substr(consignee_tel, 8) END"
    " AS consignee_tel" if f == "consignee_tel" else f for f in _ORDER_FIELDS) + """,
    replace(substr(create_time, 1, 10), '/', '-') AS create_date,
    substr(create_time, 12, 2) AS create_hour
  FROM judged WHERE reason IS NULL
),
orders_e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
    FROM orders_all) WHERE rn = 1
),
orders AS (SELECT """ + ", ".join(_ORDER_FIELDS) + """, create_date, create_hour FROM orders_e)
"""

LINES_CTE = """,
line_images AS (
  SELECT entry_id, row_no, """ + ", ".join(
    f"{_get('rc.after', f)} AS {f}" for f in _LINE_FIELDS) + """
  FROM changes WHERE table_name = 'order_detail' AND event_type = 'INSERT'
    AND NOT (""" + _DUPS.format(i="rc.after") + """)
),
lines AS (
  SELECT id AS order_detail_id, order_id, sku_id, sku_name, """ + _dec("order_price") + """
         AS order_price, """ + _int("sku_num") + """ AS sku_num, create_time, entry_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
    FROM line_images WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
)
"""

USERS_CTE = """,
user_changes AS (
  SELECT entry_id, exec_ms, row_no, event_type, """ + ", ".join(
    f"{_get('CASE WHEN event_type = ' + chr(39) + 'DELETE' + chr(39) + ' THEN rc.before ELSE rc.after END', f)} AS {f}"
    for f in _USER_FIELDS) + """
  FROM changes WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
users AS (
  SELECT """ + ", ".join(_USER_FIELDS) + """, entry_id AS applied_entry_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
    FROM user_changes WHERE id IS NOT NULL AND id <> '') WHERE rn = 1 AND event_type <> 'DELETE'
)
"""

SALES_CTE = ORDERS_CTE + LINES_CTE + USERS_CTE + """,
sale AS (
  SELECT l.order_detail_id, l.order_id, o.user_id, l.sku_id, u.gender AS user_gender,
    CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(u.birthday, '%Y-%m-%d') IS NOT NULL THEN
      (year(o.create_date::DATE) - year(u.birthday::DATE)
       - CASE WHEN month(o.create_date::DATE) * 100 + day(o.create_date::DATE)
                   < month(u.birthday::DATE) * 100 + day(u.birthday::DATE) THEN 1 ELSE 0 END)::INTEGER
    END AS user_age,
    """ + _int("u.user_level") + """::INTEGER AS user_level,
    s.price::DECIMAL(16,2) AS sku_price, s.sku_name, s.tm_id::VARCHAR AS sku_tm_id,
    l.sku_num, o.province_id, o.create_date AS dt
  FROM lines l JOIN orders o ON o.id = l.order_id
  LEFT JOIN users u ON u.id = o.user_id
  LEFT JOIN sku_info s ON s.sku_id::VARCHAR = l.sku_id
)
"""

PARSE_ORDERS_SQL = "WITH " + ORDERS_CTE + "SELECT * FROM orders"

ORDER_REJECTS_SQL = "WITH " + ORDERS_CTE + """
SELECT DISTINCT entry_id, row_no::INTEGER AS row_no, id, reason FROM judged WHERE reason IS NOT NULL"""

ORDER_LINES_SQL = "WITH " + CHANGES_CTE + LINES_CTE + "SELECT * FROM lines"

USER_DIM_UPSERT_SQL = "WITH " + CHANGES_CTE + USERS_CTE + "SELECT * FROM users"

SALE_DETAIL_BUILD_SQL = "WITH " + SALES_CTE + "SELECT * FROM sale"

CDC_CHANGE_COUNTS_SQL = """
SELECT entry_type, db_name, table_name, event_type, count(DISTINCT entry_id) AS entries,
  (SELECT coalesce(sum(coalesce(len(e.row_changes), 0)), 0) FROM (
     SELECT DISTINCT ON (entry_id) * FROM binlog_entries) e
   WHERE e.entry_type IS NOT DISTINCT FROM b.entry_type AND e.db_name IS NOT DISTINCT FROM b.db_name
     AND e.table_name IS NOT DISTINCT FROM b.table_name
     AND e.event_type IS NOT DISTINCT FROM b.event_type) AS changed_rows,
  count(*) - count(DISTINCT entry_id) AS redelivered
FROM binlog_entries b GROUP BY ALL
"""


def gmv_total_sql(date: str) -> str:
    return "WITH " + ORDERS_CTE + f"""
SELECT sum(total_amount)::DOUBLE AS gmv FROM orders WHERE create_date = '{date}'"""


def gmv_hourly_sql(date: str) -> str:
    return "WITH " + ORDERS_CTE + f"""
SELECT create_hour, sum(total_amount)::DOUBLE AS gmv FROM orders WHERE create_date = '{date}'
GROUP BY create_hour"""


GMV_DAILY_SERIES_SQL = "WITH " + ORDERS_CTE + """
SELECT create_date, count(*) AS orders, count(*) - count(total_amount) AS amount_nulls,
       sum(total_amount)::DOUBLE AS gmv, sum(total_amount)::DOUBLE / count(total_amount) AS avg_amount
FROM orders GROUP BY create_date"""

GMV_BY_PROVINCE_SQL = "WITH " + ORDERS_CTE + """
SELECT create_date, province_id, any_value(p.name) AS province_name, count(*) AS orders,
       sum(total_amount)::DOUBLE AS gmv
FROM orders o LEFT JOIN base_province p ON p.id::VARCHAR = o.province_id
GROUP BY create_date, province_id"""

BUYER_DAILY_SQL = "WITH " + ORDERS_CTE + """,
b AS (SELECT * FROM orders WHERE user_id IS NOT NULL AND user_id <> ''),
firsts AS (SELECT user_id, min(create_date) AS fd FROM b GROUP BY user_id),
per AS (SELECT create_date, user_id, count(*) AS n FROM b GROUP BY ALL)
SELECT p.create_date, sum(n)::BIGINT AS orders, count(*) AS buyers,
       count(*) FILTER (WHERE f.fd = p.create_date) AS new_buyers,
       count(*) FILTER (WHERE n >= 2) AS repeat_buyers
FROM per p JOIN firsts f USING (user_id) GROUP BY p.create_date"""

ORDER_STATUS_FUNNEL_SQL = "WITH " + ORDERS_CTE + """,
oc AS (
  SELECT event_type,
    """ + _get("CASE WHEN event_type = 'DELETE' THEN rc.before ELSE rc.after END", "id") + """ AS id,
    """ + _get("CASE WHEN event_type = 'DELETE' THEN rc.before ELSE rc.after END", "order_status") + """ AS st
  FROM changes WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
flags AS (
  SELECT id, bool_or(event_type <> 'DELETE' AND st = '1002') AS paid,
         bool_or(event_type <> 'DELETE' AND st = '1003') AS cancelled,
         bool_or(event_type <> 'DELETE' AND st = '1004') AS shipped,
         bool_or(event_type = 'DELETE') AS deleted
  FROM oc GROUP BY id
)
SELECT create_date, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE cancelled) AS cancelled, count(*) FILTER (WHERE shipped) AS shipped,
       count(*) FILTER (WHERE deleted) AS deleted
FROM orders LEFT JOIN flags USING (id) GROUP BY create_date"""

PAYMENT_LATENCY_SQL = "WITH " + ORDERS_CTE + """,
pays AS (
  SELECT * FROM (
    SELECT """ + _get("rc.after", "id") + """ AS id, exec_ms, row_number() OVER (
      PARTITION BY """ + _get("rc.after", "id") + """ ORDER BY entry_id, row_no) AS rn
    FROM changes WHERE table_name = 'order_info' AND event_type = 'UPDATE'
      AND """ + _get("rc.after", "order_status") + """ = '1002'
      AND NOT coalesce(""" + _get("rc.before", "order_status") + """ = '1002', false))
  WHERE rn = 1
)
SELECT o.create_date, count(*) AS paid_orders, avg((p.exec_ms - o.exec_ms) / 1000.0) AS avg_latency_s,
       max((p.exec_ms - o.exec_ms) / 1000.0) AS max_latency_s
FROM orders_e o JOIN pays p USING (id) GROUP BY o.create_date"""

ORDER_CURRENT_STATE_SQL = "WITH " + CHANGES_CTE + """,
oc AS (
  SELECT entry_id, row_no, event_type, """ + ", ".join(
    _get("CASE WHEN event_type = 'DELETE' THEN rc.before ELSE rc.after END", f) + f" AS {f}"
    for f in ["id", "user_id", "province_id", "order_status", "total_amount", "create_time",
              "operate_time", "tracking_no"]) + """
  FROM changes WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT id, user_id, province_id, order_status, """ + _dec("total_amount") + """ AS total_amount,
       create_time, operate_time, tracking_no, entry_id AS applied_entry_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
  FROM oc WHERE id IS NOT NULL AND id <> '') WHERE rn = 1 AND event_type <> 'DELETE'
"""

USER_HISTORY_SCD2_SQL = "WITH " + CHANGES_CTE + USERS_CTE + """,
seq AS (
  SELECT *, lead(exec_ms) OVER (PARTITION BY id ORDER BY entry_id, row_no) AS closed_at
  FROM user_changes WHERE id IS NOT NULL AND id <> ''
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY entry_id, row_no)::INTEGER AS version,
       user_level, gender, birthday, phone_num, exec_ms AS valid_from_ms, closed_at AS valid_to_ms,
       closed_at IS NULL AS is_current
FROM seq WHERE event_type <> 'DELETE'
"""


def province_sales_sql(date: str) -> str:
    return "WITH " + SALES_CTE + f""",
u AS (SELECT province_id, sum(sku_num) AS units FROM sale WHERE dt = '{date}' GROUP BY 1)
SELECT p.id AS province_id, p.name, coalesce(u.units, 0)::BIGINT AS value
FROM base_province p LEFT JOIN u ON u.province_id = p.id::VARCHAR"""


SKU_SALES_DAILY_SQL = "WITH " + SALES_CTE + """
SELECT s.dt, s.sku_id, count(*) AS lines, coalesce(sum(s.sku_num), 0)::BIGINT AS units,
       coalesce(sum(l.order_price * s.sku_num), 0)::DECIMAL(22,2) AS revenue
FROM sale s LEFT JOIN lines l USING (order_detail_id) GROUP BY s.dt, s.sku_id"""

BRAND_SALES_SHARE_SQL = "WITH " + SALES_CTE + """,
per AS (SELECT dt, sku_tm_id, coalesce(sum(sku_num), 0)::BIGINT AS units FROM sale GROUP BY ALL)
SELECT dt, sku_tm_id, units,
       CASE WHEN sum(units) OVER (PARTITION BY dt) > 0
            THEN units / sum(units) OVER (PARTITION BY dt) END AS share
FROM per"""

TOP_SKUS_PER_DAY_SQL = "WITH " + SALES_CTE + """,
per AS (SELECT dt, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS units FROM sale GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY units DESC, sku_id) AS rank FROM per)
SELECT dt, rank::INTEGER AS rank, r.sku_id, s.sku_name, units
FROM r LEFT JOIN sku_info s ON s.sku_id::VARCHAR = r.sku_id WHERE rank <= 10"""

CO_PURCHASED_SKUS_SQL = "WITH " + SALES_CTE + """,
b AS (SELECT DISTINCT order_id, sku_id FROM sale),
sup AS (SELECT sku_id, count(*) AS support FROM b GROUP BY sku_id),
pairs AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, support AS support_a, orders / support AS confidence
FROM pairs JOIN sup ON sup.sku_id = sku_a WHERE orders >= 3"""

AGE_GENDER_CUBE_SQL = "WITH " + SALES_CTE + """,
r AS (SELECT dt, CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '20岁以下'
                      WHEN user_age < 30 THEN '20-30岁' ELSE '30岁以上' END AS age_band,
             CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'other' END AS gender, sku_num
      FROM sale)
SELECT dt, coalesce(age_band, 'all') AS age_band, coalesce(gender, 'all') AS gender,
       count(*) AS lines, coalesce(sum(sku_num), 0)::BIGINT AS units
FROM r GROUP BY GROUPING SETS ((dt, age_band, gender), (dt, age_band), (dt, gender), (dt))"""
