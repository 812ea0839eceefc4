-- Per-title summary of posts made since 2026-03-14 21:00 UTC (3 hours before 2026-03-15 00:00).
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
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00'
GROUP BY title
