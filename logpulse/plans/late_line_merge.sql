-- Complete counts per minute, and those of lines that arrived over a minute after their window's end.
WITH kept AS ({{accepted_records.part}}),
families AS (
    SELECT a.user_agent,
        COALESCE((SELECT r.family FROM agent_rules r WHERE r.facet = 'browser' AND contains(a.user_agent, r.match_text)
                  ORDER BY r.rule_order, r.rule_id LIMIT 1), 'Other') AS browser,
        COALESCE((SELECT r.family FROM agent_rules r WHERE r.facet = 'os' AND contains(a.user_agent, r.match_text)
                  ORDER BY r.rule_order, r.rule_id LIMIT 1), 'Other') AS os
    FROM (SELECT DISTINCT user_agent FROM kept) a
),
stamped AS (
    SELECT *, time_bucket(INTERVAL 60 SECOND, event_time) + INTERVAL 60 SECOND AS timestamp FROM kept JOIN families USING (user_agent)
),
events AS (
    SELECT 'searches' AS metric, split_part(endpoint, '=', 2) AS series_key, timestamp, arrival_time FROM stamped
    WHERE contains(endpoint, '/store/search?name=') AND split_part(endpoint, '=', 2) <> ''
    UNION ALL SELECT 'orders', '0', timestamp, arrival_time FROM stamped WHERE contains(endpoint, '/store/checkout')
    UNION ALL SELECT 'countries', country_code, timestamp, arrival_time FROM stamped
    UNION ALL SELECT 'requests', CAST(response_code AS VARCHAR), timestamp, arrival_time FROM stamped
    UNION ALL SELECT 'browsers', browser, timestamp, arrival_time FROM stamped
    UNION ALL SELECT 'os', os, timestamp, arrival_time FROM stamped
)
SELECT metric, series_key, timestamp, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE arrival_time > timestamp + INTERVAL 60 SECOND) AS late_count
FROM events GROUP BY metric, series_key, timestamp
