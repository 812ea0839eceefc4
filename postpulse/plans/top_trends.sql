-- The 20 highest-scoring stored trends; NaN ranks as null, nulls last.
SELECT topic, title, mentions, total_score, avg_score, total_comments, avg_upvote_ratio, sources, subreddits,
    first_seen, last_seen, trend_score, time_diff_hours, velocity, status, detected_at, updated_at
FROM trend_store
ORDER BY CASE WHEN lower(trend_score::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trend_score END DESC NULLS LAST, topic ASC NULLS LAST
LIMIT 20
