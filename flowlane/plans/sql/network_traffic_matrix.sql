-- Traffic per pair of the lowest-position ranges holding source and destination.
WITH networks AS (
  SELECT position, cidr, list_reduce(string_split(split_part(cidr, '/', 1), '.')::BIGINT[], lambda a, b: a * 256 + b) AS net, split_part(cidr, '/', 2)::INT AS len
  FROM address_ranges
), hosts AS (
  SELECT position, cidr, net + (len < 31)::INT AS first, net + (1::BIGINT << (32 - len)) - 1 - (len < 31)::INT AS last FROM networks
), numbered AS (
  SELECT flows, packets, bytes,
         date_trunc('hour', CASE WHEN regexp_full_match(timestamp_end, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
              THEN try_cast(replace(rtrim(timestamp_end, 'Z'), 'T', ' ') AS TIMESTAMP) END) AS hour,
         CASE WHEN regexp_full_match(ip_src, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})') AND list_max(string_split(ip_src, '.')::INT[]) <= 255
              THEN list_reduce(string_split(ip_src, '.')::BIGINT[], lambda a, b: a * 256 + b) END AS src,
         CASE WHEN regexp_full_match(ip_dst, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})') AND list_max(string_split(ip_dst, '.')::INT[]) <= 255
              THEN list_reduce(string_split(ip_dst, '.')::BIGINT[], lambda a, b: a * 256 + b) END AS dst
  FROM flow_records
), placed AS (
  SELECT (SELECT min(position) FROM hosts WHERE src BETWEEN first AND last)::INT AS src_position,
         (SELECT min(position) FROM hosts WHERE dst BETWEEN first AND last)::INT AS dst_position, hour, flows, packets, bytes
  FROM numbered
), hourly AS (
  SELECT src_position, dst_position, hour, count(*) AS n, sum(flows) AS f, sum(packets) AS p, sum(bytes) AS b FROM placed GROUP BY ALL
)
SELECT src_position, (SELECT cidr FROM hosts WHERE position = src_position) AS src_cidr,
       dst_position, (SELECT cidr FROM hosts WHERE position = dst_position) AS dst_cidr,
       sum(n)::BIGINT AS rows, sum(f)::BIGINT AS flows, sum(p)::BIGINT AS packets, sum(b)::BIGINT AS bytes, max(b) FILTER (hour IS NOT NULL)::BIGINT AS busy_hour_bytes
FROM hourly GROUP BY src_position, dst_position
