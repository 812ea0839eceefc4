-- The trend store after merging the trends of the 3 hours before 2026-03-15 00:00 UTC, keyed on topic.
WITH run AS (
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
        WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00'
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
), merged AS (
    SELECT s, r, r.title IS NOT NULL OR r.mentions IS NOT NULL AS in_run
    FROM trend_store s
    FULL OUTER JOIN run r ON s.topic IS NOT DISTINCT FROM r.title
)
SELECT
    CASE WHEN in_run THEN r.title ELSE s.topic END AS topic,
    CASE WHEN in_run THEN r.title ELSE s.title END AS title,
    CASE WHEN in_run THEN r.mentions ELSE s.mentions END AS mentions,
    CASE WHEN in_run THEN r.total_score ELSE s.total_score END AS total_score,
    CASE WHEN in_run THEN r.avg_score ELSE s.avg_score END AS avg_score,
    CASE WHEN in_run THEN r.total_comments ELSE s.total_comments END AS total_comments,
    CASE WHEN in_run THEN r.avg_upvote_ratio ELSE s.avg_upvote_ratio END AS avg_upvote_ratio,
    CASE WHEN in_run THEN r.sources ELSE s.sources END AS sources,
    CASE WHEN in_run THEN r.subreddits ELSE s.subreddits END AS subreddits,
    CASE WHEN in_run THEN r.first_seen ELSE s.first_seen END AS first_seen,
    CASE WHEN in_run THEN r.last_seen ELSE s.last_seen END AS last_seen,
    CASE WHEN in_run THEN r.trend_score ELSE s.trend_score END AS trend_score,
    CASE WHEN in_run THEN r.time_diff_hours ELSE s.time_diff_hours END AS time_diff_hours,
    CASE WHEN in_run THEN r.velocity ELSE s.velocity END AS velocity,
    CASE WHEN in_run THEN r.status ELSE s.status END AS status,
    CASE WHEN in_run THEN TIMESTAMPTZ '2026-03-15 00:00:00+00' ELSE s.detected_at END AS detected_at,
    CASE WHEN in_run THEN TIMESTAMPTZ '2026-03-15 00:00:00+00' ELSE s.updated_at END AS updated_at
FROM merged
