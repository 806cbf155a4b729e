-- The six metrics over the different message values.
WITH distinct_messages AS (
    SELECT * FROM log_messages QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY topic_partition, msg_offset) = 1
)
SELECT * FROM (WITH log_messages AS (SELECT * FROM distinct_messages) SELECT * FROM ({{metric_rows.sql}}))
