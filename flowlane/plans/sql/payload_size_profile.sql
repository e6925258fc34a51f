-- Payload byte sizes per topic, one count per position.
SELECT topic, count(*)::BIGINT AS messages,
       min(octet_length(value))::BIGINT AS min_bytes,
       max(octet_length(value))::BIGINT AS max_bytes,
       sum(octet_length(value))::BIGINT AS total_bytes,
       sum(octet_length(value))::DOUBLE / count(*) AS mean_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM flow_messages WHERE value IS NOT NULL)
GROUP BY topic
