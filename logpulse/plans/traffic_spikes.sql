-- Minute counts far above the hour before them.
WITH counts AS MATERIALIZED ({{metric_rows.sql}}),
sums AS (
    SELECT a.metric, a.series_key, a.timestamp, a.count, CAST(COALESCE(SUM(b.count), 0) AS BIGINT) AS total
    FROM counts a LEFT JOIN counts b ON a.metric = b.metric AND a.series_key = b.series_key
        AND b.timestamp < a.timestamp AND b.timestamp >= a.timestamp - INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT metric, series_key, timestamp, count, total / 60 AS baseline FROM sums
WHERE count >= 10 AND 60 * count > 3 * total AND timestamp >= (SELECT MIN(timestamp) FROM counts) + INTERVAL 60 MINUTE
