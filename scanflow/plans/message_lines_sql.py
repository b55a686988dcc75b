"""Reference SQL for jobs over the logged message lines, as written for DuckDB."""

MESSAGE_REDELIVERY_DEDUP_SQL = """
SELECT "offset", count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT value) = 1 AS same_value
FROM messages GROUP BY "offset" HAVING count(*) > 1"""

STREAM_SOURCE_SQL = """
SELECT "offset", sender, received_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY "offset" ORDER BY received_at, value, sender) AS r
  FROM messages)
WHERE r = 1"""
