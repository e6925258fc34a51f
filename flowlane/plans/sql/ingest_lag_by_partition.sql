WITH commits AS (
  SELECT topic, partition, max(end_offset) AS next_offset FROM ingest_commits GROUP BY ALL
), positions AS (
  SELECT topic, partition, "offset", min("timestamp") AS read_at FROM flow_messages GROUP BY ALL
)
SELECT topic, partition, max("offset") AS max_offset, next_offset,
       CASE WHEN next_offset IS NOT NULL THEN greatest(max("offset") + 1 - next_offset, 0) END AS lag,
       count(*) FILTER (WHERE next_offset IS NULL OR "offset" >= next_offset) AS waiting,
       min(read_at) FILTER (WHERE next_offset IS NULL OR "offset" >= next_offset) AS oldest_waiting
FROM positions LEFT JOIN commits USING (topic, partition)
GROUP BY topic, partition, next_offset
