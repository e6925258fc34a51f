-- Every usable host of the address ranges, in pool order.
WITH r AS (
  SELECT position, scope, cidr,
         (split_part(split_part(cidr, '/', 1), '.', 1)::BIGINT * 16777216 + split_part(split_part(cidr, '/', 1), '.', 2)::BIGINT * 65536
          + split_part(split_part(cidr, '/', 1), '.', 3)::BIGINT * 256 + split_part(split_part(cidr, '/', 1), '.', 4)::BIGINT) AS net,
         split_part(cidr, '/', 2)::INT AS len
  FROM address_ranges
), h AS (
  SELECT position, scope, cidr,
         CASE WHEN len >= 31 THEN net ELSE net + 1 END AS first,
         CASE WHEN len >= 31 THEN net + (1::BIGINT << (32 - len)) - 1 ELSE net + (1::BIGINT << (32 - len)) - 2 END AS last
  FROM r
), o AS (
  SELECT *, coalesce(sum(last - first + 1) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_index
  FROM h
)
SELECT (first_index + a.addr - first)::BIGINT AS host_index, position::INT AS position, scope, cidr,
       (a.addr // 16777216) || '.' || (a.addr // 65536 % 256) || '.' || (a.addr // 256 % 256) || '.' || (a.addr % 256) AS address,
       a.addr::BIGINT AS address_num
FROM o, LATERAL (SELECT unnest(range(first, last + 1)) AS addr) AS a
