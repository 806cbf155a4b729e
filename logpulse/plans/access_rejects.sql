-- access_rejects: reference SQL (DuckDB) for the query of the same name.
WITH lines AS (
    SELECT topic_partition, msg_offset, arrival_time,
           decode(msg_value, 'replace') AS raw
    FROM log_messages
),
matched AS (
    SELECT *, COALESCE(regexp_full_match(raw, '^(\S+) (\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})\] "(\S+)(?: (\S+))?(?: (\S+))?" (\d{3}|-) (\d+|-)\s?"?([^"]*)"?(?:\s?"?[^"]*"?)?$'), FALSE) AS ok,
           regexp_extract(raw, '^(\S+) (\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})\] "(\S+)(?: (\S+))?(?: (\S+))?" (\d{3}|-) (\d+|-)\s?"?([^"]*)"?(?:\s?"?[^"]*"?)?$', ['country_code', 'host', 'client_id', 'user_id', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'sg', 'oh', 'om', 'method', 'endpoint', 'protocol', 'status', 'size', 'agent']) AS g
    FROM lines
),
typed AS (
    SELECT *,
        CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(g.mon)) AS INTEGER) AS month,
        TRY_CAST(g.yyyy AS INTEGER) AS year, TRY_CAST(g.dd AS INTEGER) AS day,
        TRY_CAST(g.hh AS INTEGER) AS hour, TRY_CAST(g.mi AS INTEGER) AS minute, TRY_CAST(g.ss AS INTEGER) AS second,
        CASE WHEN g.size = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(g.size AS BIGINT) END AS size_value
    FROM matched
),
walled AS (
    SELECT *,
        CASE WHEN ok AND month IS NOT NULL AND hour < 24 AND minute < 60 AND second < 60
             THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', year, month, day, hour, minute, second), '%Y-%m-%d %H:%M:%S')
        END AS wall
    FROM typed
),
parsed AS (
    SELECT topic_partition, msg_offset, arrival_time, raw,
        CASE WHEN NOT ok THEN 'no_match'
             WHEN wall IS NULL THEN 'bad_time'
             WHEN g.status = '-' THEN 'bad_status'
             WHEN size_value IS NULL THEN 'bad_size' END AS reject_reason,
        g.country_code, g.host, g.client_id, g.user_id,
        {'year': year, 'month': month, 'day': day, 'hour': hour, 'minute': minute, 'second': second} AS date_time,
        g.method, NULLIF(g.endpoint, '') AS endpoint, NULLIF(g.protocol, '') AS protocol,
        TRY_CAST(g.status AS INTEGER) AS response_code, size_value AS content_size, g.agent AS user_agent,
        CAST(wall AS TIMESTAMPTZ) - (CASE WHEN g.sg = '-' THEN -1 ELSE 1 END)
            * (TRY_CAST(g.oh AS INTEGER) * 3600 + TRY_CAST(g.om AS INTEGER) * 60) * INTERVAL 1 SECOND AS event_time
    FROM walled
),
records AS (
    SELECT * FROM parsed WHERE reject_reason IS NULL
)
SELECT topic_partition, msg_offset, arrival_time, raw, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
