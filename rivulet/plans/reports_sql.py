"""Independent DuckDB SQL for the report-line jobs, over the raw ``report_lines`` table.

Each constant is a complete statement; they share the parsing steps below,
written independently of the Spark expressions so the two can check each other.
"""

# Split at single spaces (dropping trailing empty fields), trim each field of
# characters <= U+0020, validate and type the fields.
REPORT_ROWS_CTE = r"""
WITH _split AS (
  SELECT line_no, received_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM report_lines
), _fields AS (
  SELECT line_no, received_at, line, len(parts) AS n,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
         regexp_replace(parts[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5
  FROM _split
), rows AS (
  SELECT line_no, received_at, f1 AS dt, f2 AS province,
         CAST(f3 AS INTEGER) AS adds, CAST(f4 AS INTEGER) AS possibles,
         CASE WHEN n >= 5 THEN CAST(f5 AS BIGINT) END AS event_ms
  FROM _fields
  WHERE n >= 4 AND f1 <> '' AND f2 <> ''
    AND regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS INTEGER) IS NOT NULL
    AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS INTEGER) IS NOT NULL
    AND (n < 5 OR (regexp_full_match(f5, '[+-]?[0-9]+') AND TRY_CAST(f5 AS BIGINT) IS NOT NULL))
)
"""

PARSE_REPORT_LINES_SQL = REPORT_ROWS_CTE + """
SELECT line_no, dt, province, adds, possibles, event_ms FROM rows
"""

TABLE_ALIAS_REPORTS_SQL = REPORT_ROWS_CTE + """
SELECT line_no, dt AS d, province AS p, adds AS a FROM rows
"""

TABLE_REPORTS_ADDS_OVER_TEN_SQL = REPORT_ROWS_CTE + """
SELECT line_no, dt, province, adds FROM rows WHERE adds > 10
"""

SQL_REPORTS_ADDS_OVER_TEN_SQL = REPORT_ROWS_CTE + """
SELECT line_no, dt, event_ms, province, adds, possibles FROM rows WHERE event_ms IS NOT NULL AND adds > 10
"""

PROVINCE_ADD_SUMS_SQL = REPORT_ROWS_CTE + """
SELECT province, CAST(sum(adds) AS BIGINT) AS adds, CAST(sum(possibles) AS BIGINT) AS possibles,
       count(*) AS lines
FROM rows GROUP BY province
"""

REPORT_SUM_AND_MIN_SQL = REPORT_ROWS_CTE + """
SELECT CAST(sum(adds) AS BIGINT) AS adds_sum, min(possibles) AS possibles_min FROM rows
"""

MAX_PROVINCE_ADD_SUM_SQL = REPORT_ROWS_CTE + """
SELECT max(s) AS max_adds FROM (SELECT CAST(sum(adds) AS BIGINT) AS s FROM rows GROUP BY province)
"""

EXTREME_REPORT_ROWS_SQL = REPORT_ROWS_CTE + """
(SELECT 'min' AS kind, line_no, dt, province, adds, possibles FROM rows
 ORDER BY adds, possibles, line_no LIMIT 1)
UNION ALL
(SELECT 'max' AS kind, line_no, dt, province, adds, possibles FROM rows
 ORDER BY adds DESC, possibles DESC, line_no LIMIT 1)
"""

DAILY_PROVINCE_GRID_SQL = REPORT_ROWS_CTE + """
SELECT d.dt, p.province, CAST(coalesce(sum(r.adds), 0) AS BIGINT) AS adds, count(r.line_no) AS lines
FROM (SELECT DISTINCT dt FROM rows) d CROSS JOIN (SELECT DISTINCT province FROM rows) p
LEFT JOIN rows r ON r.dt = d.dt AND r.province = p.province
GROUP BY d.dt, p.province
"""

FIRST_REPORT_PER_PROVINCE_SQL = REPORT_ROWS_CTE + """
SELECT province, line_no, dt, adds, possibles FROM rows
QUALIFY row_number() OVER (PARTITION BY province ORDER BY line_no) = 1
"""

PROVINCE_ADD_RANK_SQL = REPORT_ROWS_CTE + """
SELECT line_no, province, adds,
       CAST(row_number() OVER (PARTITION BY province ORDER BY adds, line_no) AS INTEGER) AS position
FROM rows
"""

TOP_ADDS_PER_PROVINCE_SQL = REPORT_ROWS_CTE + """
SELECT province, CAST(rank AS INTEGER) AS rank, line_no, adds FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY adds DESC, line_no) AS rank FROM rows)
WHERE rank <= 2
"""

REPORT_JOB_COUNTERS_SQL = REPORT_ROWS_CTE + """
SELECT CAST(sum(adds) AS BIGINT) AS adds_total, CAST(sum(possibles) AS BIGINT) AS possibles_total FROM rows
"""

RUNNING_REPORT_TOTALS_SQL = REPORT_ROWS_CTE + """
SELECT line_no, dt, province,
  CAST(sum(adds) OVER (PARTITION BY dt, province ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS adds_total,
  CAST(sum(possibles) OVER (PARTITION BY dt, province ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS possibles_total
FROM rows
"""

RUNNING_SUM_PER_PROVINCE_SQL = REPORT_ROWS_CTE + """
SELECT line_no, province, adds,
  CAST(sum(adds) OVER (PARTITION BY province ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_adds
FROM rows
"""

RUNNING_MIN_MAX_PER_PROVINCE_SQL = REPORT_ROWS_CTE + """
SELECT line_no, province,
  min(adds) OVER (PARTITION BY province ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS running_min,
  max(adds) OVER (PARTITION BY province ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS running_max
FROM rows
"""

RUNNING_EXTREME_ROW_PER_PROVINCE_SQL = REPORT_ROWS_CTE + """
SELECT line_no, province,
  arg_min(line_no, adds * 1e12 + line_no) OVER w AS min_line_no, min(adds) OVER w AS min_adds,
  arg_max(line_no, adds * 1e12 - line_no) OVER w AS max_line_no, max(adds) OVER w AS max_adds
FROM rows
WINDOW w AS (PARTITION BY province ORDER BY line_no ROWS UNBOUNDED PRECEDING)
"""

_NUMBERED = REPORT_ROWS_CTE + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY line_no) AS n FROM rows)
"""

PAIR_AVERAGE_STATE_SQL = _NUMBERED + """
SELECT province, CAST((n + 1) // 2 AS BIGINT) AS pair_no, min(line_no) AS first_line_no,
       max(line_no) AS second_line_no, CAST(trunc(sum(adds) / 2) AS BIGINT) AS avg_adds
FROM numbered GROUP BY province, (n + 1) // 2 HAVING count(*) = 2
"""

COUNT_WINDOW_TUMBLING_SQL = _NUMBERED + """
SELECT province, CAST((n - 1) // 3 + 1 AS BIGINT) AS window_no, max(line_no) AS last_line_no,
       CAST(sum(adds) AS BIGINT) AS adds
FROM numbered GROUP BY province, (n - 1) // 3 HAVING count(*) = 3
"""

COUNT_WINDOW_SLIDING_SQL = _NUMBERED + """
SELECT province, line_no,
  count(*) OVER (PARTITION BY province ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS lines,
  CAST(sum(adds) OVER (PARTITION BY province ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS adds
FROM numbered QUALIFY n % 2 = 0
"""

REPORT_TOTALS_CHANGELOG_SQL = REPORT_ROWS_CTE + """
, t AS (
  SELECT line_no, dt, province, adds AS a0, possibles AS p0,
    CAST(sum(adds) OVER w AS BIGINT) AS a, CAST(sum(possibles) OVER w AS BIGINT) AS p,
    row_number() OVER w AS n
  FROM rows WINDOW w AS (PARTITION BY dt, province ORDER BY line_no ROWS UNBOUNDED PRECEDING))
SELECT line_no, true AS is_add, dt, province, a AS adds, p AS possibles FROM t
UNION ALL
SELECT line_no, false AS is_add, dt, province, a - a0 AS adds, p - p0 AS possibles FROM t WHERE n > 1
"""
