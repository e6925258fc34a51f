-- Encoding then decoding returns every row without nulls unchanged.
SELECT * FROM flow_records
WHERE event_type IS NOT NULL AND peer_ip_src IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
  AND port_src IS NOT NULL AND port_dst IS NOT NULL AND tcp_flags IS NOT NULL AND ip_proto IS NOT NULL
  AND timestamp_start IS NOT NULL AND timestamp_end IS NOT NULL AND timestamp_arrival IS NOT NULL
  AND export_proto_seqno IS NOT NULL AND export_proto_version IS NOT NULL AND packets IS NOT NULL
  AND flows IS NOT NULL AND bytes IS NOT NULL AND writer_id IS NOT NULL
