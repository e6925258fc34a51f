-- Start, end and arrival text one second around each message's broker time.
SELECT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp") - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S.%f') AS timestamp_start,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f') AS timestamp_end,
       strftime(timezone('UTC', "timestamp") + INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S.%f') AS timestamp_arrival
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM flow_messages)
