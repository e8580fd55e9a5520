"""Independent DuckDB SQL for the pattern jobs, written as brute-force joins."""

PATTERN_START_PRICED_END_SQL = """
SELECT a.source_id, a.seq AS start_seq, b.seq AS middle_seq, c.seq AS end_seq
FROM pattern_events a
JOIN pattern_events b ON b.source_id = a.source_id AND b.seq > a.seq AND b.price >= 5.0
JOIN pattern_events c ON c.source_id = a.source_id AND c.seq > b.seq AND c.name = 'end'
WHERE a.name = 'start' AND epoch_us(c.event_ts) - epoch_us(a.event_ts) < 10000000
"""

PATTERN_ANY_MATCH_COUNTS_SQL = """
SELECT a.source_id, count(*) AS matches
FROM pattern_events a
JOIN pattern_events b ON b.source_id = a.source_id AND b.seq > a.seq AND b.name = 'middle'
JOIN pattern_events c ON c.source_id = a.source_id AND c.seq > b.seq AND c.name = 'end'
WHERE a.name = 'start' GROUP BY a.source_id
"""

PATTERN_NEXT_THEN_FIRST_SQL = """
WITH n AS (
  SELECT *, lead(seq) OVER (PARTITION BY source_id ORDER BY seq) AS next_seq,
            lead(name) OVER (PARTITION BY source_id ORDER BY seq) AS next_name
  FROM pattern_events)
SELECT a.source_id, a.seq AS start_seq, a.next_seq AS middle_seq, min(c.seq) AS end_seq
FROM n a JOIN pattern_events c ON c.source_id = a.source_id AND c.seq > a.next_seq AND c.name = 'end'
WHERE a.name = 'start' AND a.next_name = 'middle'
GROUP BY a.source_id, a.seq, a.next_seq
"""

PATTERN_MIDDLE_TWICE_SQL = """
WITH m AS (
  SELECT source_id, seq, lead(seq) OVER (PARTITION BY source_id ORDER BY seq) AS seq2
  FROM pattern_events WHERE name = 'middle')
SELECT a.source_id, a.seq AS start_seq, m.seq AS middle1_seq, m.seq2 AS middle2_seq, c.seq AS end_seq
FROM pattern_events a
JOIN m ON m.source_id = a.source_id AND m.seq > a.seq AND m.seq2 IS NOT NULL
JOIN pattern_events c ON c.source_id = a.source_id AND c.seq > m.seq2 AND c.name = 'end'
WHERE a.name = 'start' AND epoch_us(c.event_ts) - epoch_us(a.event_ts) < 10000000
"""
