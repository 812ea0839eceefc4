-- Counts of one analysis run at 2026-03-15 00:00 UTC over the trailing 3 hours.
WITH found AS (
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
), words AS (
    WITH w AS (
        SELECT unnest(string_split(lower(title), ' ')) AS word, engagement.score AS score
        FROM posts
        WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00' AND title IS NOT NULL
    )
    SELECT word, count(*)::BIGINT AS frequency, sum(score)::BIGINT AS total_engagement
    FROM w
    WHERE length(word) > 3
      AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from',
                       'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'new', 'this', 'that')
    GROUP BY word
    ORDER BY frequency DESC, word ASC
    LIMIT 50
), matched AS (
    SELECT count(*) AS n FROM found f WHERE EXISTS (SELECT 1 FROM trend_store s WHERE s.topic IS NOT DISTINCT FROM f.title)
)
SELECT
    TIMESTAMPTZ '2026-03-15 00:00:00+00' AS as_of,
    (SELECT count(*) FROM posts WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00')::BIGINT AS posts_in_window,
    (SELECT count(*) FROM found)::BIGINT AS trends,
    (SELECT n FROM matched)::BIGINT AS updated,
    ((SELECT count(*) FROM found) - (SELECT n FROM matched))::BIGINT AS inserted,
    ((SELECT count(*) FROM trend_store) - (SELECT n FROM matched))::BIGINT AS kept,
    (SELECT count(*) FROM words)::BIGINT AS keywords
