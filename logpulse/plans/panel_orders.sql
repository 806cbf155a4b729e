-- panel_orders: reference SQL (DuckDB) for the query of the same name.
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
newest AS (SELECT stamp, count FROM live WHERE metric = 'orders' AND series_key = '0' ORDER BY stamp DESC LIMIT 1)
SELECT stamp, count FROM newest WHERE stamp + INTERVAL 60 SECOND >= TIMESTAMPTZ '2025-03-30 10:15:30+00'
