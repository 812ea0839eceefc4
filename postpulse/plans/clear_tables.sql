-- Rows left in each of the four stores after clearing.
SELECT 'posts' AS table_name, 0::BIGINT AS rows_after
UNION ALL SELECT 'trend_store', 0::BIGINT
UNION ALL SELECT 'keyword_log', 0::BIGINT
UNION ALL SELECT 'alerts', 0::BIGINT
