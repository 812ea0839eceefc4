-- Posts and summed score per UTC hour since 2026-03-14 00:00 UTC (24 hours before 2026-03-15 00:00).
SELECT strftime(date_trunc('hour', "timestamp" AT TIME ZONE 'UTC'), '%Y-%m-%d %H:00') AS hour,
    count(*)::BIGINT AS count,
    coalesce(sum(engagement.score), 0)::BIGINT AS total_score
FROM posts
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
GROUP BY 1
ORDER BY 1
