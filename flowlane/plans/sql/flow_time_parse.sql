-- The flow table with its time texts read as UTC timestamps (null when unreadable).
SELECT event_type,
       peer_ip_src,
       ip_src,
       ip_dst,
       port_src,
       port_dst,
       tcp_flags,
       ip_proto,
       CASE WHEN regexp_full_match(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_start, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END AS timestamp_start,
       CASE WHEN regexp_full_match(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END AS timestamp_end,
       CASE WHEN regexp_full_match(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_arrival, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END AS timestamp_arrival,
       export_proto_seqno,
       export_proto_version,
       packets,
       flows,
       bytes,
       writer_id
FROM flow_records
