-- Steps between pages, by one window over each whole visit.
WITH records AS ({{accepted_records.part}}),
gaps AS (
    SELECT *, COALESCE(event_time - lag(event_time) OVER h > INTERVAL 30 MINUTE, TRUE) AS pause
    FROM records WINDOW h AS (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset)
),
numbered AS (
    SELECT *, SUM(CAST(pause AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
),
once AS (
    SELECT n.*, regexp_extract(endpoint, '^[^?#]*') AS page
    FROM numbered n JOIN log_messages m USING (topic_partition, msg_offset)
    QUALIFY row_number() OVER (PARTITION BY host, visit, m.msg_value ORDER BY event_time, n.arrival_time, topic_partition, msg_offset) = 1
),
steps AS (
    SELECT host, visit, page, lag(page) OVER v AS before, lead(page) OVER v AS after
    FROM once WHERE endpoint IS NOT NULL
    WINDOW v AS (PARTITION BY host, visit ORDER BY event_time, arrival_time, topic_partition, msg_offset)
),
moves AS (
    SELECT host, visit, COALESCE(before, 'visit start') AS from_page, page AS to_page FROM steps
    UNION ALL SELECT host, visit, page, 'visit end' FROM steps WHERE after IS NULL
)
SELECT from_page, to_page, COUNT(*) AS steps, COUNT(DISTINCT (host, visit)) AS visits,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
