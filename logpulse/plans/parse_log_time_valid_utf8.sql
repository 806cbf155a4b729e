-- parse_log_time_valid_utf8: reference SQL (DuckDB) for the query parse_log_time, over messages that are valid UTF-8.
WITH lines AS (
    SELECT topic_partition, msg_offset, arrival_time, decode(msg_value) AS line
    FROM log_messages
    WHERE msg_value IS NULL OR TRY(decode(msg_value)) IS NOT NULL
),
texts AS (
    SELECT topic_partition, msg_offset,
           CASE WHEN strpos(line, '[') > 0 AND strpos(substr(line, strpos(line, '[') + 1), ']') > 0
                THEN substr(line, strpos(line, '[') + 1, strpos(substr(line, strpos(line, '[') + 1), ']') - 1) END AS time_text
    FROM lines
),
m AS (
    SELECT *, COALESCE(regexp_full_match(time_text, '(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})'), FALSE) AS ok,
           regexp_extract(time_text, '(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+-])(\d{2})(\d{2})',
                          ['dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'sg', 'oh', 'om']) AS g
    FROM texts WHERE time_text IS NOT NULL
),
typed AS (
    SELECT *,
        CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(g.mon)) AS INTEGER) AS month,
        TRY_CAST(g.yyyy AS INTEGER) AS year, TRY_CAST(g.dd AS INTEGER) AS day,
        TRY_CAST(g.hh AS INTEGER) AS hour, TRY_CAST(g.mi AS INTEGER) AS minute, TRY_CAST(g.ss AS INTEGER) AS second
    FROM m
),
walled AS (
    SELECT *,
        CASE WHEN ok AND month IS NOT NULL AND hour < 24 AND minute < 60 AND second < 60
             THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', year, month, day, hour, minute, second), '%Y-%m-%d %H:%M:%S')
        END AS wall
    FROM typed
)
SELECT topic_partition, msg_offset, time_text, wall IS NOT NULL AS valid,
       CASE WHEN wall IS NOT NULL THEN {'year': year, 'month': month, 'day': day, 'hour': hour, 'minute': minute, 'second': second} END AS date_time,
       CAST(wall AS TIMESTAMPTZ) - (CASE WHEN g.sg = '-' THEN -1 ELSE 1 END)
            * (TRY_CAST(g.oh AS INTEGER) * 3600 + TRY_CAST(g.om AS INTEGER) * 60) * INTERVAL 1 SECOND AS event_time
FROM walled
