-- repeated_deliveries: reference SQL (DuckDB) for the query of the same name.
SELECT arg_min(topic_partition, (arrival_time, topic_partition, msg_offset)) AS first_partition,
       arg_min(msg_offset, (arrival_time, topic_partition, msg_offset)) AS first_offset,
       COUNT(*) AS copies, MIN(arrival_time) AS first_arrival, MAX(arrival_time) AS last_arrival
FROM log_messages WHERE msg_value IS NOT NULL
GROUP BY msg_value HAVING COUNT(*) >= 2
