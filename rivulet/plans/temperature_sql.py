"""Independent DuckDB SQL for the temperature jobs over raw ``temp_lines``."""

READINGS_CTE = r"""
WITH _split AS (
  SELECT line_no, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM temp_lines
), _f AS (
  SELECT line_no, len(parts) AS n,
    regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
    regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
    regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
    regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
    regexp_replace(parts[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5
  FROM _split
), readings AS (
  SELECT line_no, CAST(f1 AS INTEGER) AS uid, f2 AS uname, CAST(f3 AS DOUBLE) AS temp,
         CAST(f4 AS BIGINT) AS event_ms, f5 AS location,
         CASE WHEN CAST(f3 AS DOUBLE) BETWEEN 36.0 AND 37.8 THEN 'normal' ELSE 'abnormal' END AS route
  FROM _f
  WHERE n >= 5 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL
    AND f2 <> '' AND regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL AND f5 <> ''
)
"""

PARSE_TEMP_LINES_SQL = READINGS_CTE + "SELECT line_no, uid, uname, temp, event_ms, location FROM readings"

PER_PARTITION_PARSE_SQL = PARSE_TEMP_LINES_SQL

TEMPERATURE_ROUTING_SQL = READINGS_CTE + "SELECT line_no, uid, uname, temp, event_ms, location, route FROM readings"

TEMPERATURE_UNION_SQL = READINGS_CTE + """
SELECT line_no, uid, uname, temp, route FROM readings WHERE route = 'normal'
UNION ALL SELECT line_no, uid, uname, temp, route FROM readings WHERE route = 'normal'
UNION ALL SELECT line_no, uid, uname, temp, route FROM readings WHERE route = 'abnormal'
"""

TEMPERATURE_MESSAGES_SQL = READINGS_CTE + """
SELECT line_no, route,
  CASE WHEN route = 'normal' THEN 'normal traveller id:' || uid || ' name:' || uname
       ELSE 'abnormal traveller id:' || uid || ' name:' || uname || ' temp:' || CAST(temp AS VARCHAR) END AS message
FROM readings
"""

ABNORMAL_READINGS_HOURLY_SQL = READINGS_CTE + """
SELECT location, make_timestamp((event_ms // 3600000) * 3600000000) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE route = 'abnormal') AS abnormal, max(temp) AS max_temp
FROM readings GROUP BY location, event_ms // 3600000
"""
