-- Each smoke message, one per position, in cycles 1 to 3.
SELECT topic, "partition", "offset", c.range::BIGINT AS cycle, value
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM flow_messages WHERE topic = 'netflow.raw.smoke')
CROSS JOIN range(1, 4) AS c
