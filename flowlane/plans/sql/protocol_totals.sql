-- Rows and traffic per exact ip_proto text, null included.
SELECT ip_proto,
       count(*)::BIGINT AS rows,
       sum(flows)::BIGINT AS flows,
       sum(packets)::BIGINT AS packets,
       sum(bytes)::BIGINT AS bytes
FROM flow_records
GROUP BY ip_proto
