-- snapshot_history: reference SQL (DuckDB) for the query of the same name.
WITH written AS (
    SELECT p.poll_id, p.dashboard_id, p.panel, p.polled_at, w.*,
           ROW_NUMBER() OVER (
               PARTITION BY p.poll_id, w.series_key, w.stamp
               ORDER BY w.write_time DESC, w.hits DESC NULLS LAST, w.ttl_s DESC NULLS LAST) AS version
    FROM panel_polls p JOIN metric_writes w ON w.metric = p.panel AND w.write_time <= p.polled_at
),
live AS (
    SELECT poll_id, dashboard_id, panel, polled_at, series_key, stamp, CAST(hits AS BIGINT) AS count
    FROM written
    WHERE version = 1 AND hits IS NOT NULL
      AND (ttl_s IS NULL OR polled_at < write_time + ttl_s * INTERVAL 1 SECOND)
),
latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY poll_id, series_key ORDER BY stamp DESC) AS pos FROM live)
    WHERE pos = 1
),
marked AS (
    SELECT *, stamp + INTERVAL 60 SECOND >= polled_at AS fresh FROM latest
),
series AS (
    SELECT m.poll_id, m.dashboard_id, m.panel, m.polled_at, m.series_key, c.series_order,
           CASE WHEN m.fresh THEN m.count ELSE 0 END AS count
    FROM marked m JOIN series_config c ON c.panel = m.panel AND c.series_key = m.series_key
    WHERE m.panel IN ('requests', 'searches')
)
SELECT poll_id, dashboard_id, panel, polled_at, series_key, count FROM series
UNION ALL
SELECT poll_id, dashboard_id, panel, polled_at, series_key, count FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY poll_id ORDER BY stamp DESC) AS k
    FROM marked WHERE panel = 'orders' AND series_key = '0') WHERE k = 1 AND fresh
UNION ALL
SELECT m.poll_id, m.dashboard_id, m.panel, m.polled_at, r.iso_a2 AS series_key, m.count
FROM marked m JOIN map_regions r ON r.country_code = m.series_key
WHERE m.panel = 'countries' AND m.fresh
UNION ALL
SELECT poll_id, dashboard_id, panel, polled_at, series_key, count
FROM marked WHERE panel IN ('os', 'browsers') AND fresh
