"""Independent DuckDB SQL for the people and gender-code jobs."""

PERSONS_CTE = r"""
WITH _split AS (
  SELECT line_no, received_at,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM person_lines
), _f AS (
  SELECT line_no, received_at, len(parts) AS n,
    regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
    regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
    regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
    regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM _split
), persons AS (
  SELECT line_no, received_at, f1 AS uid, f2 AS uname, CAST(f3 AS INTEGER) AS code, f4 AS addr
  FROM _f
  WHERE n >= 4 AND f1 <> '' AND f2 <> '' AND regexp_full_match(f3, '[+-]?[0-9]+')
    AND TRY_CAST(f3 AS INTEGER) IS NOT NULL
), latest AS (
  SELECT code, arg_max(label, version) AS label FROM gender_codes GROUP BY code
), in_force AS (
  SELECT p.line_no, arg_max(g.label, g.version) AS label
  FROM persons p JOIN gender_codes g ON g.code = p.code AND g.updated_at <= p.received_at
  GROUP BY p.line_no
)
"""

GENDER_LOOKUP_BATCH_SQL = PERSONS_CTE + """
SELECT p.line_no, p.uid, p.uname, coalesce(l.label, '妖') AS gender, p.addr
FROM persons p LEFT JOIN latest l ON l.code = p.code
"""

GENDER_LOOKUP_STREAM_SQL = PERSONS_CTE + """
SELECT p.line_no, p.uid, p.uname, coalesce(f.label, 'o') AS gender, p.addr
FROM persons p LEFT JOIN in_force f ON f.line_no = p.line_no
"""

GENDER_LOOKUP_AS_OF_SQL = GENDER_LOOKUP_STREAM_SQL

GENDER_COUNTS_DAILY_SQL = PERSONS_CTE + """
SELECT CAST(p.received_at AS DATE) AS day, coalesce(f.label, 'o') AS gender, count(*) AS people
FROM persons p LEFT JOIN in_force f ON f.line_no = p.line_no GROUP BY 1, 2
"""

GENDER_LOOKUP_CACHED_FILE_SQL = PERSONS_CTE + r"""
SELECT p.line_no, p.uid, p.uname,
  coalesce(substring(regexp_replace(l.label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 1), 'o') AS gender, p.addr
FROM persons p LEFT JOIN latest l ON l.code = p.code
"""

CUSTOM_MAP_WITH_SETUP_SQL = GENDER_LOOKUP_CACHED_FILE_SQL

PERSON_CODE_JOIN_SQL = PERSONS_CTE + """
SELECT p.line_no, p.uid, p.code, g.version, g.label FROM persons p JOIN gender_codes g ON g.code = p.code
"""

REPLICATE_ROWS_SQL = """
SELECT CAST(t AS INTEGER) AS target, code, label, version, updated_at
FROM gender_codes, (SELECT unnest(range(0, 4)) AS t)
"""
