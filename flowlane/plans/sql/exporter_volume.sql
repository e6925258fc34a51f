-- Traffic and distinct destinations per exporting device.
SELECT peer_ip_src,
       count(*)::BIGINT AS rows,
       sum(flows)::BIGINT AS flows,
       sum(packets)::BIGINT AS packets,
       sum(bytes)::BIGINT AS bytes,
       count(DISTINCT ip_dst)::BIGINT AS distinct_dst
FROM flow_records
GROUP BY peer_ip_src
