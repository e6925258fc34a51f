-- Pauses of more than 15 minutes between neighbouring arrival times of an exporter, and after its last one.
WITH heard AS (
  SELECT DISTINCT peer_ip_src,
         CASE WHEN regexp_full_match(timestamp_arrival, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
              THEN try_cast(replace(rtrim(timestamp_arrival, 'Z'), 'T', ' ') AS TIMESTAMP) END AS heard_at
  FROM flow_records
), pauses AS (
  SELECT peer_ip_src, heard_at AS silent_from, lead(heard_at) OVER (PARTITION BY peer_ip_src ORDER BY heard_at) AS silent_until, max(heard_at) OVER () AS latest
  FROM heard WHERE peer_ip_src IS NOT NULL AND heard_at IS NOT NULL
)
SELECT peer_ip_src, silent_from, silent_until, epoch_us(coalesce(silent_until, latest)) - epoch_us(silent_from) AS silent_us
FROM pauses WHERE epoch_us(coalesce(silent_until, latest)) - epoch_us(silent_from) > 900000000
