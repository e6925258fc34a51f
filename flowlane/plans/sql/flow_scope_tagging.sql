-- Each flow tagged with the lowest-position range holding its source and destination.
WITH r AS (
  SELECT position, scope,
         (split_part(split_part(cidr, '/', 1), '.', 1)::BIGINT * 16777216 + split_part(split_part(cidr, '/', 1), '.', 2)::BIGINT * 65536
          + split_part(split_part(cidr, '/', 1), '.', 3)::BIGINT * 256 + split_part(split_part(cidr, '/', 1), '.', 4)::BIGINT) AS net,
         split_part(cidr, '/', 2)::INT AS len
  FROM address_ranges
), h AS (
  SELECT position, scope,
         CASE WHEN len >= 31 THEN net ELSE net + 1 END AS first,
         CASE WHEN len >= 31 THEN net + (1::BIGINT << (32 - len)) - 1 ELSE net + (1::BIGINT << (32 - len)) - 2 END AS last
  FROM r
), f AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN regexp_full_match(ip_src, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
               AND regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 1)::INT <= 255 AND regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 2)::INT <= 255
               AND regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 3)::INT <= 255 AND regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 4)::INT <= 255
              THEN regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 1)::BIGINT * 16777216 + regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 2)::BIGINT * 65536
                 + regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 3)::BIGINT * 256 + regexp_extract(ip_src, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 4)::BIGINT END AS src_num,
         CASE WHEN regexp_full_match(ip_dst, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
               AND regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 1)::INT <= 255 AND regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 2)::INT <= 255
               AND regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 3)::INT <= 255 AND regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 4)::INT <= 255
              THEN regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 1)::BIGINT * 16777216 + regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 2)::BIGINT * 65536
                 + regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 3)::BIGINT * 256 + regexp_extract(ip_dst, '^(\d+)\.(\d+)\.(\d+)\.(\d+)$', 4)::BIGINT END AS dst_num
  FROM flow_records
)
SELECT event_type, peer_ip_src, ip_src, ip_dst, port_src, port_dst, tcp_flags, ip_proto,
       timestamp_start, timestamp_end, timestamp_arrival, export_proto_seqno, export_proto_version,
       packets, flows, bytes, writer_id,
       (SELECT min(position) FROM h WHERE f.src_num BETWEEN h.first AND h.last)::INT AS src_position,
       (SELECT arg_min(scope, position) FROM h WHERE f.src_num BETWEEN h.first AND h.last) AS src_scope,
       (SELECT min(position) FROM h WHERE f.dst_num BETWEEN h.first AND h.last)::INT AS dst_position,
       (SELECT arg_min(scope, position) FROM h WHERE f.dst_num BETWEEN h.first AND h.last) AS dst_scope
FROM f
