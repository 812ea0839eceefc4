-- The 30 most frequent keyword-log rows as tags with compact frequency counts.
WITH ranked AS (
    SELECT keyword, frequency,
        row_number() OVER (ORDER BY frequency DESC, keyword ASC NULLS LAST, "timestamp" DESC)::INTEGER AS rank
    FROM keyword_log
)
SELECT rank, keyword,
    CASE WHEN frequency >= 1000000 THEN CAST(round((frequency / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
         WHEN frequency >= 1000 THEN CAST(round((frequency / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
         ELSE (frequency)::BIGINT::VARCHAR END AS frequency_text
FROM ranked
WHERE rank <= 30
