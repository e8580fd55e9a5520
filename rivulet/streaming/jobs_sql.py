"""Independent DuckDB SQL for the streaming jobs' final results."""

from rivulet.plans.behavior_sql import HOURLY_PV_UV_SQL
from rivulet.plans.patterns_sql import PATTERN_START_PRICED_END_SQL
from rivulet.plans.reports_sql import (PAIR_AVERAGE_STATE_SQL, REPORT_ROWS_CTE, RUNNING_SUM_PER_PROVINCE_SQL,
                                       TABLE_REPORTS_ADDS_OVER_TEN_SQL)
from rivulet.plans.temperature_sql import TEMPERATURE_ROUTING_SQL
from rivulet.plans.words_sql import TOKENS_CTE, WORD_COUNT_BATCH_SQL

READ_QUEUE_STRINGS_SQL = "SELECT msg_partition, msg_offset, msg_ts, value FROM behavior_log"

HOURLY_PV_UV_TO_DB_SQL = HOURLY_PV_UV_SQL

_TOTALS = REPORT_ROWS_CTE + """
, totals AS (SELECT dt, province, CAST(sum(adds) AS BIGINT) AS adds, CAST(sum(possibles) AS BIGINT) AS possibles
             FROM rows GROUP BY dt, province)
"""

REPORT_TOTALS_TO_DB_SQL = _TOTALS + "SELECT dt, province, adds, possibles FROM totals"

REPORT_TOTALS_TO_QUEUE_SQL = _TOTALS + """
SELECT dt, province, dt || '_' || province || '_' || adds || '_' || possibles AS payload FROM totals
"""

REPORT_DELIVERY_STREAM_SQL = REPORT_ROWS_CTE + """
SELECT line_no, dt, province,
       dt || '_' || province || '_' || CAST(sum(adds) OVER w AS BIGINT) || '_' || CAST(sum(possibles) OVER w AS BIGINT) AS payload
FROM rows WINDOW w AS (PARTITION BY dt, province ORDER BY line_no)
"""

REPORT_TOTALS_TO_KV_SQL = _TOTALS + """
SELECT dt || '_' || province AS kv_key, adds || '_' || possibles AS kv_value FROM totals
"""

REPORT_TOTALS_TO_INDEX_SQL = _TOTALS + """
SELECT dt || '_' || province AS doc_id,
       CAST(json_object('dt', dt, 'province', province, 'adds', CAST(adds AS VARCHAR),
                        'possibles', CAST(possibles AS VARCHAR)) AS VARCHAR) AS doc
FROM totals
"""

REPORT_ROWS_TO_DAILY_PARQUET_SQL = REPORT_ROWS_CTE + "SELECT dt, province, adds, possibles FROM rows"

REPORT_LINES_HOURLY_TEXT_SQL = r"""
SELECT strftime(received_at, '%Y%m%d%H') AS bucket, regexp_replace(line, '\r$', '') AS line FROM report_lines
"""

TEMPERATURE_ROUTING_STREAM_SQL = TEMPERATURE_ROUTING_SQL

TABLE_REPORTS_ADDS_OVER_TEN_STREAM_SQL = TABLE_REPORTS_ADDS_OVER_TEN_SQL

WORD_COUNT_STREAM_SQL = WORD_COUNT_BATCH_SQL

LONG_WORD_COUNT_STREAM_SQL = TOKENS_CTE + """
SELECT token AS word, count(*) AS count FROM tokens WHERE length(token) > 5 GROUP BY token
"""

CUSTOM_KEYED_STATE_SQL = PAIR_AVERAGE_STATE_SQL

RUNNING_SUMS_TO_FILES_SQL = "SELECT province, running_adds FROM (" + RUNNING_SUM_PER_PROVINCE_SQL + ")"

PATTERN_MATCHES_STREAM_SQL = """
WITH m AS (""" + PATTERN_START_PRICED_END_SQL + """),
t AS (SELECT seq, CASE WHEN volume IS NULL
        THEN 'Event(id=' || id || ', name=' || name || ', price=' || CAST(price AS VARCHAR) || ')'
        ELSE 'SubEvent(id=' || id || ', name=' || name || ', price=' || CAST(price AS VARCHAR)
             || ', volume=' || CAST(volume AS VARCHAR) || ')' END AS txt
      FROM pattern_events)
SELECT m.source_id, m.start_seq, m.middle_seq, m.end_seq,
       a.txt || chr(9) || '|' || chr(9) || b.txt || chr(9) || '|' || chr(9) || c.txt AS match_text
FROM m JOIN t a ON a.seq = m.start_seq JOIN t b ON b.seq = m.middle_seq JOIN t c ON c.seq = m.end_seq
"""
