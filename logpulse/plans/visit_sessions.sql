-- Visits by one window over all records of a host. DuckDB decodes an invalid byte as a question mark, which no address holds.
WITH records AS ({{accepted_records.part}}),
gaps AS (
    SELECT *, COALESCE(event_time - lag(event_time) OVER h > INTERVAL 30 MINUTE, TRUE) AS pause
    FROM records WINDOW h AS (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset)
),
numbered AS (
    SELECT *, SUM(CAST(pause AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
)
SELECT replace(host, '?', chr(65533)) AS host, MIN(event_time) AS started_at, MAX(event_time) AS ended_at, COUNT(*) AS requests,
       COUNT(*) FILTER (contains(endpoint, '/store/search?name=')) AS searches,
       COUNT(*) FILTER (contains(endpoint, '/store/checkout')) AS checkouts,
       FIRST(endpoint ORDER BY event_time, arrival_time, topic_partition, msg_offset) AS entry_endpoint
FROM numbered GROUP BY host, visit
