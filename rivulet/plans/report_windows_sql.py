"""Independent DuckDB SQL for the report window jobs (processing time is ``received_at``)."""

from rivulet.plans.reports_sql import REPORT_ROWS_CTE

_US = "epoch_us(received_at)"


def _tumbling(size_s: int) -> str:
    return f"({_US} // {size_s * 1_000_000}) * {size_s * 1_000_000}"


PROVINCE_TUMBLING_ADD_SUM_SQL = REPORT_ROWS_CTE + f"""
SELECT province, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(adds) AS BIGINT) AS adds, count(*) AS lines
FROM (SELECT *, {_tumbling(5)} AS ws FROM rows) GROUP BY province, ws
"""

PROVINCE_SLIDING_ADD_SUM_SQL = REPORT_ROWS_CTE + f"""
, spread AS (
  SELECT r.*, ({_US} // 2000000) * 2000000 - k * 2000000 AS ws
  FROM rows r, (SELECT unnest(range(0, 3)) AS k)
)
SELECT province, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(adds) AS BIGINT) AS adds, count(*) AS lines
FROM spread WHERE ws + 5000000 > {_US} GROUP BY province, ws
"""

WINDOW_MAX_ADD_ROW_SQL = REPORT_ROWS_CTE + f"""
SELECT province, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       line_no, dt, adds, possibles
FROM (SELECT *, {_tumbling(5)} AS ws FROM rows)
QUALIFY row_number() OVER (PARTITION BY province, ws ORDER BY adds DESC, line_no DESC) = 1
"""

WINDOW_MEAN_ADDS_SQL = REPORT_ROWS_CTE + f"""
SELECT province, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(adds) AS DOUBLE) / count(*) AS mean_adds, count(*) AS lines
FROM (SELECT *, {_tumbling(5)} AS ws FROM rows) GROUP BY province, ws
"""

WINDOW_INT_MEAN_SLIDING_SQL = REPORT_ROWS_CTE + f"""
, spread AS (
  SELECT r.*, ({_US} // 5000000) * 5000000 - k * 5000000 AS ws
  FROM rows r, (SELECT unnest(range(0, 2)) AS k)
)
SELECT province, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(trunc(sum(adds) / count(*)) AS BIGINT) AS int_mean, count(*) AS lines
FROM spread WHERE ws + 10000000 > {_US} GROUP BY province, ws
"""

WINDOW_EARLY_FIRE_SQL = REPORT_ROWS_CTE + f"""
, w AS (
  SELECT *, {_tumbling(20)} AS ws,
    count(*) OVER (PARTITION BY province, {_tumbling(20)} ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS n,
    sum(adds) OVER (PARTITION BY province, {_tumbling(20)} ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS s
  FROM rows)
SELECT province, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       'early' AS kind, n AS lines, CAST(s AS BIGINT) AS adds FROM w WHERE n % 5 = 0
UNION ALL
SELECT province, make_timestamp(ws), make_timestamp(ws + 20000000), 'final', count(*), CAST(sum(adds) AS BIGINT)
FROM w GROUP BY province, ws
"""


def _sessions(time_expr: str, where: str) -> str:
    return REPORT_ROWS_CTE + f"""
, t AS (SELECT province, adds, {time_expr} AS t FROM rows WHERE {where}),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY province ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY province ORDER BY t) > INTERVAL 5 SECOND
                     THEN 1 ELSE 0 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY province ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT province, min(t) AS session_start, max(t) + INTERVAL 5 SECOND AS session_end,
       CAST(sum(adds) AS BIGINT) AS adds, count(*) AS lines
FROM s GROUP BY province, sid
"""


PROVINCE_EVENT_SESSIONS_SQL = _sessions("make_timestamp(event_ms * 1000)", "event_ms IS NOT NULL")
PROVINCE_INGEST_SESSIONS_SQL = _sessions("received_at::TIMESTAMP", "true")

CUSTOM_MERGEABLE_MEAN_SQL = WINDOW_MEAN_ADDS_SQL
CUSTOM_WINDOW_FUNCTION_SQL = WINDOW_INT_MEAN_SLIDING_SQL
