"""Independent DuckDB SQL for the behaviour-topic jobs over raw ``behavior_log``."""

DECODED_CTE = r"""
WITH _j AS (
  SELECT msg_partition, msg_offset, msg_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js
  FROM behavior_log
), _k AS (
  SELECT msg_partition, msg_offset, msg_ts,
         json_extract_string(js, '$.user_id') AS user_id, json_extract_string(js, '$.item_id') AS item_id,
         json_extract_string(js, '$.category_id') AS category_id, json_extract_string(js, '$.behavior') AS behavior,
         json_extract_string(js, '$.ts') AS ts_text
  FROM _j WHERE js IS NOT NULL
), decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, user_id, item_id, category_id, behavior,
         CAST(try_strptime(replace(ts_text, 'Z', ''), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS TIMESTAMP)
           AS ts
  FROM _k
  WHERE regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
)
"""

DECODE_BEHAVIOR_MESSAGES_SQL = DECODED_CTE + """
SELECT msg_partition, msg_offset, user_id, item_id, category_id, behavior, ts FROM decoded WHERE ts IS NOT NULL
"""

HOURLY_PV_UV_SQL = DECODED_CTE + """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM decoded WHERE ts IS NOT NULL GROUP BY 1
"""

BEHAVIOR_LABEL_COUNTS_SQL = DECODED_CTE + """
SELECT CASE behavior WHEN 'pv' THEN 'page view' WHEN 'cart' THEN 'add to cart' WHEN 'fav' THEN 'favourite'
                     WHEN 'buy' THEN 'purchase' ELSE 'other' END AS label, count(*) AS messages
FROM decoded WHERE ts IS NOT NULL GROUP BY 1
"""

DEDUP_RESENT_MESSAGES_SQL = """
SELECT value, arg_min(msg_partition, (msg_ts, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (msg_ts, msg_partition, msg_offset)) AS msg_offset, min(msg_ts) AS msg_ts,
       count(*) AS copies
FROM behavior_log WHERE value IS NOT NULL GROUP BY value
"""

TOP_ITEMS_PER_CATEGORY_SQL = DECODED_CTE + """
SELECT category_id, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT category_id, item_id, count(*) AS views,
         row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, item_id) AS rank
  FROM decoded WHERE ts IS NOT NULL AND behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL
  GROUP BY category_id, item_id)
WHERE rank <= 3
"""

BEHAVIOR_SESSIONS_SQL = DECODED_CTE + """
, u AS (SELECT * FROM decoded WHERE ts IS NOT NULL AND user_id IS NOT NULL)
, g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, msg_partition, msg_offset)
                         <= INTERVAL 30 MINUTE
                       THEN 0 ELSE 1 END AS new FROM u)
, s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, msg_partition, msg_offset
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM s GROUP BY user_id, sid
"""

VIEW_CART_BUY_SEQUENCES_SQL = DECODED_CTE + """
, d AS (SELECT * FROM decoded WHERE ts IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT p.user_id, p.item_id, p.msg_partition AS pv_partition, p.msg_offset AS pv_offset,
       c.msg_partition AS cart_partition, c.msg_offset AS cart_offset,
       b.msg_partition AS buy_partition, b.msg_offset AS buy_offset, p.ts AS pv_ts, b.ts AS buy_ts
FROM d p JOIN d c ON c.user_id = p.user_id AND c.item_id = p.item_id AND c.behavior = 'cart' AND c.ts > p.ts
JOIN d b ON b.user_id = p.user_id AND b.item_id = p.item_id AND b.behavior = 'buy' AND b.ts > c.ts
WHERE p.behavior = 'pv' AND b.ts - p.ts < INTERVAL 1 HOUR
"""

HOURLY_PV_UV_LATE_AWARE_SQL = DECODED_CTE + """
, w AS (
  SELECT *, max(ts) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS wm,
         date_trunc('hour', ts) AS ws
  FROM decoded WHERE ts IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM w WHERE wm IS NULL OR wm < ws + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND GROUP BY ws
"""

BEHAVIOR_WATERMARK_BY_PARTITION_SQL = DECODED_CTE + """
SELECT msg_partition, msg_offset, ts, mx AS max_ts,
       CAST((epoch_us(mx) - epoch_us(ts)) // 1000 AS BIGINT) AS lag_ms
FROM (SELECT *, max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset ROWS UNBOUNDED PRECEDING) AS mx
      FROM decoded WHERE ts IS NOT NULL)
"""
