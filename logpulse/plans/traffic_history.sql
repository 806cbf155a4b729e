-- Totals and peaks per hour and day, of streamed and archived lines together.
WITH minutes AS (
    SELECT metric, series_key, timestamp, SUM(count) AS n FROM (
        SELECT metric, series_key, timestamp, count FROM ({{metric_rows.sql}})
        UNION ALL SELECT metric, series_key, timestamp, count FROM ({{backfill_access_metrics.sql}}) WHERE count > 0
    ) GROUP BY ALL
),
grains AS (
    SELECT *, 'hour' AS grain, date_trunc('hour', timestamp - INTERVAL 60 SECOND) AS period_start FROM minutes
    UNION ALL SELECT *, 'day', date_trunc('day', timestamp - INTERVAL 60 SECOND) FROM minutes
)
SELECT metric, series_key, grain, period_start, CAST(SUM(n) AS BIGINT) AS count,
       CAST(MAX(n) AS BIGINT) AS peak_count, FIRST(timestamp ORDER BY n DESC, timestamp) AS peak_at
FROM grains GROUP BY metric, series_key, grain, period_start
