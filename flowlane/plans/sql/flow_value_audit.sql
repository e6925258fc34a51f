-- Counts of odd but legal values in the flow table.
SELECT count(*)::BIGINT AS rows,
       count_if(n = 17)::BIGINT AS all_null,
       count_if(n > 0 AND n < 17)::BIGINT AS some_null,
       count_if(bytes < packets)::BIGINT AS bytes_below_packets,
       count_if(coalesce(packets < 0, false) OR coalesce(flows < 0, false) OR coalesce(bytes < 0, false)
                OR coalesce(tcp_flags < 0, false) OR coalesce(port_src < 0, false) OR coalesce(port_dst < 0, false))::BIGINT AS negative,
       count_if(lower(ip_proto) = 'icmp' AND (coalesce(port_src <> 0, false) OR coalesce(port_dst <> 0, false)))::BIGINT AS icmp_ports,
       count_if(ip_proto IS NOT NULL AND ip_proto NOT IN ('tcp', 'udp', 'icmp'))::BIGINT AS odd_proto,
       count_if((timestamp_start IS NOT NULL AND (CASE WHEN regexp_full_match(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END) IS NULL) OR (timestamp_end IS NOT NULL AND (CASE WHEN regexp_full_match(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END) IS NULL) OR (timestamp_arrival IS NOT NULL AND (CASE WHEN regexp_full_match(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END) IS NULL))::BIGINT AS unreadable_time
FROM (SELECT *, (event_type IS NULL)::INT + (peer_ip_src IS NULL)::INT + (ip_src IS NULL)::INT + (ip_dst IS NULL)::INT + (port_src IS NULL)::INT + (port_dst IS NULL)::INT + (tcp_flags IS NULL)::INT + (ip_proto IS NULL)::INT + (timestamp_start IS NULL)::INT + (timestamp_end IS NULL)::INT + (timestamp_arrival IS NULL)::INT + (export_proto_seqno IS NULL)::INT + (export_proto_version IS NULL)::INT + (packets IS NULL)::INT + (flows IS NULL)::INT + (bytes IS NULL)::INT + (writer_id IS NULL)::INT AS n FROM flow_records)
