-- The 30 most frequent keyword-log rows across all runs.
SELECT keyword, frequency, total_engagement, "timestamp"
FROM keyword_log
ORDER BY frequency DESC, keyword ASC NULLS LAST, "timestamp" DESC
LIMIT 30
