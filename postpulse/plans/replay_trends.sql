-- Trends of the 3 hours before 2026-03-08 00:00 UTC, later posts excluded, with at least 5 mentions.
WITH summary AS (
    SELECT
        title,
        count(*)::BIGINT AS mentions,
        sum(engagement.score)::BIGINT AS total_score,
        avg(engagement.score)::DOUBLE AS avg_score,
        sum(engagement.num_comments)::BIGINT AS total_comments,
        avg(engagement.upvote_ratio)::DOUBLE AS avg_upvote_ratio,
        coalesce(list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))), []::VARCHAR[]) AS sources,
        coalesce(list_sort(list_distinct(list(subreddit) FILTER (WHERE subreddit IS NOT NULL))), []::VARCHAR[]) AS subreddits,
        min("timestamp") AS first_seen,
        max("timestamp") AS last_seen
    FROM posts
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-07 21:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-08 00:00:00+00'
    GROUP BY title
    HAVING count(*) >= 5
), scored AS (
    SELECT *,
        (total_score * 0.4::DOUBLE + (mentions * 50) * 0.3::DOUBLE + (total_comments * 5) * 0.3::DOUBLE) / 100.0::DOUBLE AS trend_score,
        ((epoch_us(last_seen) // 1000000) - (epoch_us(first_seen) // 1000000)) / 3600.0::DOUBLE AS time_diff_hours
    FROM summary
)
SELECT title, mentions, total_score, avg_score, total_comments, avg_upvote_ratio, sources, subreddits,
    first_seen, last_seen, trend_score, time_diff_hours,
    CASE WHEN time_diff_hours > 0 THEN mentions / time_diff_hours ELSE mentions::DOUBLE END AS velocity,
    CASE WHEN trend_score >= 10 THEN 'viral' WHEN trend_score >= 5 THEN 'rising'
         WHEN trend_score >= 2 THEN 'emerging' ELSE 'normal' END AS status
FROM scored
ORDER BY trend_score DESC NULLS LAST, title ASC NULLS LAST
