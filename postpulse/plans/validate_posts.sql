-- Rows of posts breaking each data rule.
WITH flags AS (
    SELECT
        title IS NULL AS null_title,
        regexp_full_match(title, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]*') AS blank_title,
        "timestamp" IS NULL AS null_timestamp,
        engagement IS NULL AS null_engagement,
        engagement IS NOT NULL AND engagement.score IS NULL AS null_score,
        isnan(engagement.upvote_ratio) OR isinf(engagement.upvote_ratio)
            OR engagement.upvote_ratio < 0 OR engagement.upvote_ratio > 1 AS bad_ratio,
        engagement.num_comments < 0 AS negative_comments,
        count(*) OVER (PARTITION BY post_id) > 1 AS repeated_post_id
    FROM posts
)
SELECT rule, rows::BIGINT AS rows FROM (
    SELECT 'null_title' AS rule, count(*) FILTER (WHERE null_title) AS rows FROM flags
    UNION ALL SELECT 'blank_title', count(*) FILTER (WHERE blank_title) FROM flags
    UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE null_timestamp) FROM flags
    UNION ALL SELECT 'null_engagement', count(*) FILTER (WHERE null_engagement) FROM flags
    UNION ALL SELECT 'null_score', count(*) FILTER (WHERE null_score) FROM flags
    UNION ALL SELECT 'bad_ratio', count(*) FILTER (WHERE bad_ratio) FROM flags
    UNION ALL SELECT 'negative_comments', count(*) FILTER (WHERE negative_comments) FROM flags
    UNION ALL SELECT 'repeated_post_id', count(*) FILTER (WHERE repeated_post_id) FROM flags
)
