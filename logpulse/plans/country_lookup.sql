-- country_lookup: reference SQL (DuckDB) for the query of the same name.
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
)
SELECT l.series_key AS country_code, r.iso_a2, r.region_name, l.stamp, l.count
FROM latest l JOIN map_regions r ON r.country_code = l.series_key
WHERE l.metric = 'countries'
