-- Visits per search word, and those with a later checkout.
WITH records AS ({{accepted_records.part}}),
gaps AS (
    SELECT *, COALESCE(event_time - lag(event_time) OVER h > INTERVAL 30 MINUTE, TRUE) AS pause
    FROM records WINDOW h AS (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset)
),
numbered AS (
    SELECT *, SUM(CAST(pause AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
)
, searched AS (
    SELECT host, visit, NULLIF(regexp_extract(endpoint, '[?&]name=([^&#]*)', 1), '') AS keyword, MIN(event_time) AS at
    FROM numbered WHERE split_part(endpoint, '?', 1) = '/store/search' GROUP BY ALL
)
SELECT keyword, COUNT(*) AS visits,
       COUNT(*) FILTER (EXISTS (SELECT 1 FROM numbered n WHERE n.host = s.host AND n.visit = s.visit
                                AND contains(n.endpoint, '/store/checkout') AND n.event_time >= s.at)) AS converted
FROM searched s WHERE keyword IS NOT NULL GROUP BY keyword
