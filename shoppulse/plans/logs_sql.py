"""DuckDB statements that state what the log queries return.

They run over views named after the raw tables and serve as independent
checks of the Spark plans in ``logs`` and ``devices``.
"""

# Distinct messages with their parsed body, when the body is a JSON object.
MESSAGES_CTE = """
msgs AS (
  SELECT DISTINCT msg_offset, recv_ms, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
              THEN body::JSON END AS j
  FROM app_logs
),
routed AS (
  SELECT *,
         coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'startup', false) AS is_launch,
         coalesce(json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '', false) AS has_mid
  FROM msgs
)
"""

LAUNCHES_CTE = MESSAGES_CTE + """,
launches AS (
  SELECT msg_offset,
         json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.vs') AS vs,
         recv_ms AS ts,
         strftime(epoch_ms(recv_ms), '%Y-%m-%d') AS log_date,
         strftime(epoch_ms(recv_ms), '%H') AS log_hour
  FROM routed WHERE j IS NOT NULL AND is_launch AND has_mid
),
dau AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY ts,
      uid NULLS FIRST, appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST,
      ch NULLS FIRST, vs NULLS FIRST) AS rn
    FROM launches) WHERE rn = 1
)
"""

EVENTS_CTE = MESSAGES_CTE + """,
events AS (
  SELECT msg_offset,
         json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.appid') AS appid,
         json_extract_string(j, '$.area') AS area, json_extract_string(j, '$.type') AS type,
         json_extract_string(j, '$.evid') AS evid,
         CASE WHEN json_type(j, '$.pgid') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.pgid') AS INTEGER)
              WHEN json_type(j, '$.pgid') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.pgid'), '[0-9]+')
              THEN try_cast(json_extract_string(j, '$.pgid') AS INTEGER) END AS pgid,
         CASE WHEN json_type(j, '$.npgid') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.npgid') AS INTEGER)
              WHEN json_type(j, '$.npgid') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.npgid'), '[0-9]+')
              THEN try_cast(json_extract_string(j, '$.npgid') AS INTEGER) END AS npgid,
         CASE WHEN json_type(j, '$.itemid') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.itemid') AS INTEGER)
              WHEN json_type(j, '$.itemid') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.itemid'), '[0-9]+')
              THEN try_cast(json_extract_string(j, '$.itemid') AS INTEGER) END AS itemid,
         recv_ms AS ts,
         strftime(epoch_ms(recv_ms), '%Y-%m-%d') AS log_date,
         strftime(epoch_ms(recv_ms), '%H') AS log_hour
  FROM routed WHERE j IS NOT NULL AND NOT is_launch AND has_mid
)
"""

PARSE_STARTUP_LOGS_SQL = "WITH " + LAUNCHES_CTE + "SELECT * FROM launches"

DAU_BACKFILL_SQL = "WITH " + LAUNCHES_CTE + "SELECT * FROM dau"

LOG_REJECTS_SQL = "WITH " + MESSAGES_CTE + """
SELECT msg_offset, CASE WHEN j IS NULL THEN 'not_json' ELSE 'no_mid' END AS reason, body
FROM routed WHERE j IS NULL OR NOT has_mid
"""

EVENT_LOG_TABLE_SQL = "WITH " + EVENTS_CTE + "SELECT * FROM events"

SEEN_DEVICE_TABLE_SQL = "WITH " + LAUNCHES_CTE + "SELECT DISTINCT log_date, mid FROM launches"


def dau_total_sql(date: str) -> str:
    return "WITH " + LAUNCHES_CTE + f"""
SELECT count(DISTINCT mid) AS dau FROM launches WHERE log_date = '{date}'"""


def dau_hourly_sql(date: str) -> str:
    return "WITH " + LAUNCHES_CTE + f"""
SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = '{date}' GROUP BY log_hour"""


def new_devices_sql(date: str) -> str:
    return "WITH " + LAUNCHES_CTE + f"""
SELECT count(*) AS new_mid FROM (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
WHERE d = '{date}'"""


NEW_DEVICE_TABLE_SQL = "WITH " + LAUNCHES_CTE + """
SELECT mid, log_date AS first_date, ts AS first_ts, uid, area, os, ch, vs FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST,
    area NULLS FIRST, os NULLS FIRST, ch NULLS FIRST, vs NULLS FIRST) AS rn FROM launches)
WHERE rn = 1
"""

NEW_DEVICES_BY_CHANNEL_SQL = "WITH nd AS (" + NEW_DEVICE_TABLE_SQL + """)
SELECT first_date, ch, count(*) AS new_mid FROM nd GROUP BY first_date, ch"""

DAU_DAILY_SERIES_SQL = "WITH " + LAUNCHES_CTE + """,
firsts AS (SELECT d AS log_date, count(*) AS new_mid FROM
           (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid) GROUP BY d)
SELECT l.log_date, count(DISTINCT mid) AS dau, coalesce(any_value(f.new_mid), 0) AS new_mid,
       count(*) AS launches
FROM launches l LEFT JOIN firsts f USING (log_date) GROUP BY l.log_date
"""

DAU_BY_AREA_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, area, count(*) AS dau FROM dau GROUP BY log_date, area"""

HOURLY_ACTIVE_DEVICES_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, log_hour, count(DISTINCT mid) AS devices, count(*) AS launches
FROM launches GROUP BY log_date, log_hour"""

VERSION_ADOPTION_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, vs, count(*) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM dau GROUP BY log_date, vs"""

LATE_LOG_AUDIT_SQL = "WITH " + MESSAGES_CTE + """,
ordered AS (
  SELECT msg_offset, recv_ms, j IS NOT NULL AND is_launch AND has_mid AS launch,
         max(recv_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM routed
)
SELECT strftime(epoch_ms(recv_ms), '%Y-%m-%d') AS log_date, count(*) AS late_messages,
       count(*) FILTER (WHERE launch) AS late_launches, max(newest - recv_ms) AS max_delay_ms
FROM ordered WHERE newest - recv_ms > 7200000 GROUP BY 1
"""

DEVICE_RETENTION_SQL = "WITH " + LAUNCHES_CTE + """,
act AS (SELECT DISTINCT mid, log_date::DATE AS day FROM launches),
cohort AS (SELECT mid, min(day) AS cday FROM act GROUP BY mid),
last AS (SELECT max(day) AS last_day FROM act)
SELECT strftime(c.cday, '%Y-%m-%d') AS cohort_date, count(DISTINCT c.mid) AS new_mid,
  CASE WHEN c.cday + 1 <= any_value(last_day) THEN count(DISTINCT a.mid) FILTER (WHERE a.day = c.cday + 1) END AS d1,
  CASE WHEN c.cday + 3 <= any_value(last_day) THEN count(DISTINCT a.mid) FILTER (WHERE a.day = c.cday + 3) END AS d3,
  CASE WHEN c.cday + 7 <= any_value(last_day) THEN count(DISTINCT a.mid) FILTER (WHERE a.day = c.cday + 7) END AS d7
FROM cohort c CROSS JOIN last LEFT JOIN act a ON a.mid = c.mid AND a.day IN (c.cday + 1, c.cday + 3, c.cday + 7)
GROUP BY c.cday
"""

ROLLING_ACTIVE_DEVICES_SQL = "WITH " + LAUNCHES_CTE + """,
act AS (SELECT DISTINCT mid, log_date::DATE AS day FROM launches),
days AS (SELECT DISTINCT day FROM act)
SELECT strftime(d.day, '%Y-%m-%d') AS log_date,
       count(DISTINCT a.mid) FILTER (WHERE a.day = d.day) AS dau,
       count(DISTINCT a.mid) FILTER (WHERE a.day > d.day - 7) AS wau,
       count(DISTINCT a.mid) AS mau
FROM days d JOIN act a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""
