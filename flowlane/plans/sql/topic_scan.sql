-- One row per message position of the main topic; copies collapse.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM flow_messages
WHERE topic = 'netflow.raw'
