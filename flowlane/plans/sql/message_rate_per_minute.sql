-- Messages and payload bytes per topic and UTC broker minute.
SELECT topic, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
       count(*)::BIGINT AS messages,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM flow_messages)
GROUP BY ALL
