-- Rows of each result table; keys of orders and requests have to be plain 32-bit integers.
WITH tables(table_name, key_column, key_type) AS (
    VALUES ('searches', 'keyword', 'string'), ('orders', 'id', 'int'), ('countries', 'country_code', 'string'),
           ('requests', 'response_code', 'int'), ('os', 'os', 'string'), ('browsers', 'browser', 'string')
)
SELECT table_name, key_column, key_type, COUNT(metric) AS rows
FROM tables LEFT JOIN ({{metric_upsert.sql}}) ON metric = table_name
     AND (key_type = 'string' OR CAST(TRY_CAST(series_key AS INTEGER) AS VARCHAR) = series_key)
GROUP BY table_name, key_column, key_type
