-- Per exporting device, its five destinations with the most bytes.
SELECT peer_ip_src, rank::INT AS rank, ip_dst, rows, bytes
FROM (
  SELECT peer_ip_src, ip_dst, count(*)::BIGINT AS rows, sum(bytes)::BIGINT AS bytes,
         row_number() OVER (PARTITION BY peer_ip_src ORDER BY sum(bytes) DESC NULLS LAST, ip_dst ASC NULLS LAST) AS rank
  FROM flow_records
  GROUP BY peer_ip_src, ip_dst
)
WHERE rank <= 5
