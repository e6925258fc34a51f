-- Per topic partition: positions, copied rows, offset span, gaps and time range.
SELECT topic, "partition",
       count(DISTINCT "offset")::BIGINT AS messages,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS copied_rows,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM flow_messages
GROUP BY topic, "partition"
