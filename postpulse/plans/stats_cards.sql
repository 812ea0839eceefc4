-- Dashboard counters at 2026-03-15 00:00 UTC as display text.
WITH c AS (
    SELECT
        (SELECT count(*) FROM trend_store) AS total_trends,
        (SELECT count(*) FROM trend_store
          WHERE status IN ('viral', 'rising') AND detected_at >= TIMESTAMPTZ '2026-03-14 00:00:00+00') AS active_trends,
        (SELECT count(*) FROM posts) AS total_documents,
        (SELECT count(*) FROM posts WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 23:00:00+00') AS recent_data
)
SELECT
    CASE WHEN total_trends >= 1000000 THEN CAST(round((total_trends / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
         WHEN total_trends >= 1000 THEN CAST(round((total_trends / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
         ELSE (total_trends)::BIGINT::VARCHAR END AS total_trends,
    CASE WHEN active_trends >= 1000000 THEN CAST(round((active_trends / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
         WHEN active_trends >= 1000 THEN CAST(round((active_trends / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
         ELSE (active_trends)::BIGINT::VARCHAR END AS active_trends,
    CASE WHEN total_documents >= 1000000 THEN CAST(round((total_documents / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
         WHEN total_documents >= 1000 THEN CAST(round((total_documents / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
         ELSE (total_documents)::BIGINT::VARCHAR END AS total_documents,
    CASE WHEN recent_data >= 1000000 THEN CAST(round((recent_data / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
         WHEN recent_data >= 1000 THEN CAST(round((recent_data / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
         ELSE (recent_data)::BIGINT::VARCHAR END AS recent_data,
    strftime(TIMESTAMPTZ '2026-03-15 00:00:00+00' AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M') AS last_update
FROM c
