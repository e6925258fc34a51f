-- Payloads sent at two or more positions of a topic.
SELECT topic, value, count(*)::BIGINT AS copies,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM flow_messages WHERE value IS NOT NULL)
GROUP BY topic, value
HAVING count(*) >= 2
