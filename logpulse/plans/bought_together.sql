-- Items ordered in the same visit, by comparing all baskets.
WITH records AS ({{accepted_records.part}}),
gaps AS (
    SELECT *, COALESCE(event_time - lag(event_time) OVER h > INTERVAL 30 MINUTE, TRUE) AS pause
    FROM records WINDOW h AS (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset)
),
numbered AS (
    SELECT *, SUM(CAST(pause AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time, arrival_time, topic_partition, msg_offset ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
),
baskets AS (
    SELECT DISTINCT host, visit, NULLIF(regexp_extract(endpoint, '[?&]itemId=([^&#]*)', 1), '') AS item_id
    FROM numbered WHERE contains(endpoint, '/store/checkout')
),
filled AS (SELECT * FROM baskets WHERE item_id IS NOT NULL),
sizes AS (SELECT item_id, COUNT(*) AS n FROM filled GROUP BY item_id),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT host, visit FROM filled)),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, COUNT(*) AS visits_both
    FROM filled a JOIN filled b ON a.host = b.host AND a.visit = b.visit AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT p.item_id, p.other_item_id, visits_both, visits_both / s.n AS share, (visits_both / s.n) / (o.n / total.n) AS lift
FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes o ON o.item_id = p.other_item_id, total
