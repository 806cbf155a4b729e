-- panel_requests: reference SQL (DuckDB) for the query of the same name.
WITH written AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY metric, series_key, stamp
        ORDER BY write_time DESC, hits DESC NULLS LAST, ttl_s DESC NULLS LAST) AS version
    FROM metric_writes
    WHERE write_time <= TIMESTAMPTZ '2025-03-30 10:15:30+00'
),
live AS (
    SELECT metric, series_key, stamp, CAST(hits AS BIGINT) AS count
    FROM written
    WHERE version = 1 AND hits IS NOT NULL
      AND (ttl_s IS NULL OR TIMESTAMPTZ '2025-03-30 10:15:30+00' < write_time + ttl_s * INTERVAL 1 SECOND)
),
latest AS (
    SELECT metric, series_key, stamp, count FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY metric, series_key ORDER BY stamp DESC) AS pos FROM live)
    WHERE pos = 1
),
shown AS (
    SELECT c.series_key, c.series_order,
           CASE WHEN l.stamp + INTERVAL 60 SECOND >= TIMESTAMPTZ '2025-03-30 10:15:30+00' THEN l.count ELSE 0 END AS count
    FROM series_config c JOIN latest l ON l.metric = c.panel AND l.series_key = c.series_key
    WHERE c.panel = 'requests'
)
SELECT series_key, series_order, count,
       COALESCE((SELECT SUM(o.count) FROM shown o WHERE o.series_order > s.series_order), 0) AS stack_lower,
       COALESCE((SELECT SUM(o.count) FROM shown o WHERE o.series_order > s.series_order), 0) + count AS stack_upper,
       (SELECT SUM(o.count) FROM shown o) AS stack_total
FROM shown s
