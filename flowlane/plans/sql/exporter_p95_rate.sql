-- Every flow's bytes in every five-minute interval that it touches; then each exporter's intervals from the highest rate down.
WITH parsed AS (
  SELECT peer_ip_src, bytes,
         epoch_us(CASE WHEN regexp_full_match(timestamp_start, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
              THEN try_cast(replace(rtrim(timestamp_start, 'Z'), 'T', ' ') AS TIMESTAMP) END) AS s,
         epoch_us(CASE WHEN regexp_full_match(timestamp_end, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
              THEN try_cast(replace(rtrim(timestamp_end, 'Z'), 'T', ' ') AS TIMESTAMP) END) AS e
  FROM flow_records WHERE peer_ip_src IS NOT NULL AND bytes >= 0
), counted AS (
  SELECT *, least(s, e) // 300000000 AS first_slot, CASE WHEN s < e THEN e - 1 ELSE e END // 300000000 AS last_slot
  FROM parsed WHERE s IS NOT NULL AND e IS NOT NULL
), pieces AS (
  SELECT *, unnest(generate_series(first_slot, last_slot)) AS slot FROM counted
), slots AS (
  SELECT peer_ip_src, slot,
         sum(CASE WHEN s < e THEN bytes * ((least(e, (slot + 1) * 300000000) - greatest(s, slot * 300000000)) / (e - s)) ELSE bytes END) * 8 / 300 AS bps
  FROM pieces GROUP BY ALL
), period AS (
  SELECT (max(last_slot) - min(first_slot) + 1) // 20 AS dropped FROM counted
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY peer_ip_src ORDER BY bps DESC) AS place FROM slots
), rates AS (
  SELECT peer_ip_src, max(bps) AS peak_bps, coalesce(max(bps) FILTER (place = dropped + 1), 0) AS p95_bps FROM ranked, period GROUP BY ALL
), totals AS (
  SELECT peer_ip_src, sum(bytes)::BIGINT AS bytes FROM counted GROUP BY ALL
)
SELECT peer_ip_src, bytes, peak_bps, p95_bps FROM totals JOIN rates USING (peer_ip_src)
