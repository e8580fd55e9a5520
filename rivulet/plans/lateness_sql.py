"""Independent DuckDB SQL for the event-time jobs over timed report lines."""

from rivulet.plans.reports_sql import REPORT_ROWS_CTE

_TIMED = REPORT_ROWS_CTE + """
, timed AS (SELECT * FROM rows WHERE event_ms IS NOT NULL)
"""

# Watermark before each line: largest earlier event time (from 0) minus 10 s.
_WM10 = _TIMED + """
, wm AS (
  SELECT *, greatest(coalesce(max(event_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING), 0), 0) - 10000 AS wm_ms,
         (event_ms // 3000) * 3000 AS ws
  FROM timed)
, st AS (
  SELECT *, ws + 3000 AS we,
    CASE WHEN wm_ms < ws + 3000 - 1 THEN 'on_time'
         WHEN wm_ms < ws + 3000 - 1 + 2000 THEN 'late' ELSE 'dropped' END AS status
  FROM wm)
"""

WATERMARK_TRACE_SQL = _TIMED + """
SELECT line_no, event_ms, mx AS max_event_ms, mx - 10000 AS watermark_ms,
       event_ms < coalesce(lag(mx - 10000) OVER (ORDER BY line_no), -10000) AS is_late
FROM (SELECT *, greatest(max(event_ms) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING), 0) AS mx FROM timed)
"""

WINDOW_FIRST_LAST_BOUNDS_SQL = _WM10 + """
SELECT province, ws AS window_start_ms, we AS window_end_ms,
       strftime(make_timestamp(min(event_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS first_event,
       strftime(make_timestamp(max(event_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS last_event
FROM st WHERE status = 'on_time' GROUP BY province, ws, we
"""

LATE_DROP_WINDOWS_SQL = _WM10 + """
SELECT province, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       count(*) AS lines, CAST(sum(adds) AS BIGINT) AS adds
FROM st WHERE status = 'on_time' GROUP BY province, ws, we
"""

LATE_ALLOWED_REFIRE_SQL = _WM10 + """
, ot AS (SELECT province, ws, we, count(*) AS n0, sum(adds) AS a0 FROM st WHERE status = 'on_time'
         GROUP BY province, ws, we)
, lt AS (SELECT province, ws, we,
           row_number() OVER (PARTITION BY province, ws ORDER BY line_no) AS k,
           sum(adds) OVER (PARTITION BY province, ws ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS la
         FROM st WHERE status = 'late')
SELECT province, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       0 AS firing, n0 AS lines, CAST(a0 AS BIGINT) AS adds FROM ot
UNION ALL
SELECT lt.province, make_timestamp(lt.ws * 1000), make_timestamp(lt.we * 1000), CAST(k AS INTEGER),
       coalesce(n0, 0) + k, CAST(coalesce(a0, 0) + la AS BIGINT)
FROM lt LEFT JOIN ot ON lt.province = ot.province AND lt.ws = ot.ws
"""

LATE_SIDE_OUTPUT_SQL = _WM10 + """
SELECT line_no, province, event_ms, wm_ms AS watermark_ms FROM st WHERE status = 'dropped'
"""

WATERMARK_MIN_OF_INPUTS_SQL = _TIMED + """
, wm AS (
  SELECT *, least(
     greatest(coalesce(max(CASE WHEN line_no % 2 = 0 THEN event_ms END) OVER p, 0), 0),
     greatest(coalesce(max(CASE WHEN line_no % 2 = 1 THEN event_ms END) OVER p, 0), 0)) - 10000 AS wm_ms,
     (event_ms // 3000) * 3000 AS ws
  FROM timed WINDOW p AS (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT province, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*) AS lines, CAST(sum(adds) AS BIGINT) AS adds
FROM wm WHERE wm_ms < ws + 3000 - 1 GROUP BY province, ws
"""

# Watermark before each line without a starting value: null for the first line.
_WM2 = _TIMED + """
, wm AS (
  SELECT *, max(event_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm_ms
  FROM timed)
"""

TABLE_TUMBLE_COUNT_SQL = _WM2 + """
SELECT dt, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       count(*) AS reports
FROM (SELECT *, (event_ms // 2000) * 2000 AS ws FROM wm)
WHERE wm_ms IS NULL OR wm_ms < ws + 2000 - 1 GROUP BY dt, ws
"""

TABLE_SLIDE_COUNT_SQL = _WM2 + """
SELECT dt, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS reports
FROM (SELECT wm.*, (event_ms // 5000) * 5000 - k * 5000 AS ws FROM wm, (SELECT unnest([0, 1]) AS k))
WHERE wm_ms IS NULL OR wm_ms < ws + 10000 - 1 GROUP BY dt, ws
"""

SQL_TUMBLE_SUM_SQL = _WM2 + """
SELECT province, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       CAST(sum(adds) AS BIGINT) AS adds
FROM (SELECT *, (event_ms // 2000) * 2000 AS ws FROM wm)
WHERE wm_ms IS NULL OR wm_ms < ws + 2000 - 1 GROUP BY province, ws
"""

SQL_HOP_SUM_SQL = _WM2 + """
SELECT province, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(adds) AS BIGINT) AS adds
FROM (SELECT *, (event_ms // 10000) * 10000 AS ws FROM wm)
WHERE event_ms - ws < 5000 AND (wm_ms IS NULL OR wm_ms < ws + 5000 - 1) GROUP BY province, ws
"""
