-- local_time: reference SQL (DuckDB) for the query of the same name.
SELECT poll_id, viewer_zone, polled_at,
       CASE WHEN viewer_zone IS NULL THEN NULL ELSE polled_at AT TIME ZONE viewer_zone END AS local_at
FROM panel_polls
