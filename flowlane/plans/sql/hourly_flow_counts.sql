-- Rows and traffic per UTC hour of flow end time; unreadable times form a null hour.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', t))) AS hour,
       count(*)::BIGINT AS rows, sum(flows)::BIGINT AS flows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes
FROM (SELECT *, CASE WHEN regexp_full_match(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$') AND substr(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2), 7, 2)::INT < 60 THEN timezone('UTC', try_strptime(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 1) || ' ' || regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 2) || '.' || rpad(substr(regexp_extract(timestamp_end, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$', 3), 2), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')) END AS t FROM flow_records)
GROUP BY ALL
