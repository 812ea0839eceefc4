-- Titles whose status in a scheduled run differs with and without the posts stored after it.
WITH sums AS (
    SELECT r.run_id, r.min_mentions, p.title,
        count(*) AS mentions_now,
        count(*) FILTER (WHERE p.collected_at <= r.as_of OR p.collected_at IS NULL) AS mentions_then,
        sum(engagement.score) AS score_now,
        sum(engagement.score) FILTER (WHERE p.collected_at <= r.as_of OR p.collected_at IS NULL) AS score_then,
        sum(engagement.num_comments) AS comments_now,
        sum(engagement.num_comments) FILTER (WHERE p.collected_at <= r.as_of OR p.collected_at IS NULL) AS comments_then
    FROM analysis_runs r
    JOIN posts p ON p."timestamp" < r.as_of AND p."timestamp" >= r.as_of - to_hours(r.window_hours)
    GROUP BY r.run_id, r.min_mentions, p.title
), scored AS (
    SELECT *,
        (score_now * 0.4::DOUBLE + (mentions_now * 50) * 0.3::DOUBLE + (comments_now * 5) * 0.3::DOUBLE) / 100.0::DOUBLE AS now,
        (score_then * 0.4::DOUBLE + (mentions_then * 50) * 0.3::DOUBLE + (comments_then * 5) * 0.3::DOUBLE) / 100.0::DOUBLE AS "then"
    FROM sums
), statuses AS (
    SELECT run_id, title,
        CASE WHEN mentions_then < min_mentions THEN NULL WHEN "then" >= 10 THEN 'viral' WHEN "then" >= 5 THEN 'rising'
             WHEN "then" >= 2 THEN 'emerging' ELSE 'normal' END AS status_then,
        CASE WHEN mentions_now < min_mentions THEN NULL WHEN now >= 10 THEN 'viral' WHEN now >= 5 THEN 'rising'
             WHEN now >= 2 THEN 'emerging' ELSE 'normal' END AS status_now,
        mentions_then::BIGINT AS mentions_then, mentions_now::BIGINT AS mentions_now
    FROM scored
)
SELECT * FROM statuses WHERE status_then IS DISTINCT FROM status_now
