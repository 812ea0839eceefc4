-- The 20 highest-scoring stored trends as JSON documents: numbers scrubbed to 0, ISO times, nulls kept.
WITH top AS (
    SELECT *,
        row_number() OVER (ORDER BY CASE WHEN lower(trend_score::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trend_score END DESC NULLS LAST,
                                    topic ASC NULLS LAST)::INTEGER AS rank
    FROM trend_store
)
SELECT rank, json_object(
        'topic', topic,
        'title', title,
        'mentions', coalesce(mentions, 0),
        'total_score', coalesce(total_score, 0),
        'avg_score', CASE WHEN avg_score IS NULL OR lower(avg_score::VARCHAR) IN ('nan', '-nan') OR lower(avg_score::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE avg_score END,
        'total_comments', coalesce(total_comments, 0),
        'avg_upvote_ratio', CASE WHEN avg_upvote_ratio IS NULL OR lower(avg_upvote_ratio::VARCHAR) IN ('nan', '-nan') OR lower(avg_upvote_ratio::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE avg_upvote_ratio END,
        'sources', sources,
        'subreddits', subreddits,
        'first_seen', CASE WHEN first_seen IS NULL THEN NULL WHEN epoch_us(first_seen) % 1000000 = 0 THEN strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ELSE strftime(first_seen AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END,
        'last_seen', CASE WHEN last_seen IS NULL THEN NULL WHEN epoch_us(last_seen) % 1000000 = 0 THEN strftime(last_seen AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ELSE strftime(last_seen AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END,
        'trend_score', CASE WHEN trend_score IS NULL OR lower(trend_score::VARCHAR) IN ('nan', '-nan') OR lower(trend_score::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE trend_score END,
        'time_diff_hours', CASE WHEN time_diff_hours IS NULL OR lower(time_diff_hours::VARCHAR) IN ('nan', '-nan') OR lower(time_diff_hours::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE time_diff_hours END,
        'velocity', CASE WHEN velocity IS NULL OR lower(velocity::VARCHAR) IN ('nan', '-nan') OR lower(velocity::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE velocity END,
        'status', status,
        'detected_at', CASE WHEN detected_at IS NULL THEN NULL WHEN epoch_us(detected_at) % 1000000 = 0 THEN strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ELSE strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END,
        'updated_at', CASE WHEN updated_at IS NULL THEN NULL WHEN epoch_us(updated_at) % 1000000 = 0 THEN strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ELSE strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END
    )::VARCHAR AS doc
FROM top
WHERE rank <= 20
