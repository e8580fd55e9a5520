"""Independent DuckDB SQL for the word-count jobs over ``text_lines``."""

TOKENS_CTE = """
WITH _split AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM text_lines
), tokens AS (
  SELECT line_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS token FROM _split
)
"""

LINE_TOKENS_SQL = TOKENS_CTE + "SELECT line_id, pos, token FROM tokens"

CUSTOM_FLAT_MAP_TOKENS_SQL = LINE_TOKENS_SQL

WORD_COUNT_BATCH_SQL = TOKENS_CTE + "SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"

TOP_WORDS_SQL = TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank, token AS word, count(*) AS count
FROM tokens GROUP BY token ORDER BY count DESC, word LIMIT 2
"""

WORD_COUNT_CHANGELOG_SQL = TOKENS_CTE + """
, n AS (SELECT line_id, pos, token, row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS n FROM tokens)
SELECT line_id, pos, true AS is_add, token AS word, n AS count FROM n
UNION ALL
SELECT line_id, pos, false AS is_add, token AS word, n - 1 AS count FROM n WHERE n > 1
"""

DISTINCT_LINES_SQL = "SELECT line, count(*) AS occurrences FROM text_lines GROUP BY line"

NONBLANK_LINES_SQL = r"""
SELECT line_id, line FROM text_lines WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
"""

NONEMPTY_LINES_SQL = "SELECT line_id, line FROM text_lines WHERE length(line) > 0"
