"""Independent DuckDB SQL for the CSV age jobs."""

AGES_CTE = r"""
WITH _m AS (
  SELECT line_no, line,
         regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') AS ok,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 1) AS f1,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 2) AS f2
  FROM age_csv WHERE line <> ''
), _u AS (
  SELECT line_no, ok,
    CASE WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE f1 END AS name,
    CASE WHEN starts_with(f2, '"') THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS age_text
  FROM _m
), ages AS (
  SELECT line_no, name, CAST(age_text AS INTEGER) AS age FROM _u
  WHERE ok AND regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS INTEGER) IS NOT NULL
)
"""

AGE_CSV_PARSE_SQL = AGES_CTE + "SELECT line_no, name, age FROM ages"

AGE_SUM_BY_NAME_SQL = AGES_CTE + "SELECT name, CAST(sum(age) AS BIGINT) AS sum_ages FROM ages GROUP BY name"
