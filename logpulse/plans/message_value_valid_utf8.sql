-- message_value_valid_utf8: reference SQL (DuckDB) for the query message_value, over messages that are valid UTF-8.
WITH lines AS (
    SELECT topic_partition, msg_offset, arrival_time, decode(msg_value) AS line
    FROM log_messages
    WHERE msg_value IS NULL OR TRY(decode(msg_value)) IS NOT NULL
)
SELECT topic_partition, msg_offset, arrival_time, line FROM lines
