-- The 30 most frequent keyword-log rows as JSON documents with ISO times.
WITH top AS (
    SELECT *, row_number() OVER (ORDER BY frequency DESC, keyword ASC NULLS LAST, "timestamp" DESC)::INTEGER AS rank
    FROM keyword_log
)
SELECT rank, json_object(
        'keyword', keyword, 'frequency', frequency, 'total_engagement', total_engagement,
        'timestamp', CASE WHEN "timestamp" IS NULL THEN NULL WHEN epoch_us("timestamp") % 1000000 = 0 THEN strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ELSE strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END
    )::VARCHAR AS doc
FROM top
WHERE rank <= 30
