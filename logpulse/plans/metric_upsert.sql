-- metric_upsert: reference SQL (DuckDB) for the query of the same name.
WITH written AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY metric, series_key, stamp
        ORDER BY write_time DESC, hits DESC NULLS LAST, ttl_s DESC NULLS LAST) AS version
    FROM metric_writes
)
SELECT metric, series_key, stamp, CAST(hits AS BIGINT) AS count, write_time,
       write_time + ttl_s * INTERVAL 1 SECOND AS expires_at
FROM written
WHERE version = 1 AND hits IS NOT NULL
