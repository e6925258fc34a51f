-- Groups of equal flow rows (null equal to null) with two or more members.
SELECT event_type, peer_ip_src, ip_src, ip_dst, port_src, port_dst, tcp_flags, ip_proto,
       timestamp_start, timestamp_end, timestamp_arrival, export_proto_seqno, export_proto_version,
       packets, flows, bytes, writer_id, count(*)::BIGINT AS copies
FROM flow_records
GROUP BY ALL
HAVING count(*) >= 2
