-- Mentions per hour of active span for every title posted in the 3 hours before 2026-03-15 00:00 UTC.
WITH t AS (
    SELECT title, count(*)::BIGINT AS mentions, min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM posts
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00'
    GROUP BY title
), s AS (
    SELECT *, ((epoch_us(last_seen) // 1000000) - (epoch_us(first_seen) // 1000000)) / 3600.0::DOUBLE AS time_diff_hours
    FROM t
)
SELECT title, mentions, first_seen, last_seen, time_diff_hours,
    CASE WHEN time_diff_hours > 0 THEN mentions / time_diff_hours ELSE mentions::DOUBLE END AS velocity
FROM s
