-- The keyword log after appending the top keywords of the 3 hours before 2026-03-15 00:00 UTC.
WITH run AS (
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
)
SELECT keyword, frequency, total_engagement, "timestamp" FROM keyword_log
UNION ALL
SELECT word AS keyword, frequency, total_engagement, TIMESTAMPTZ '2026-03-15 00:00:00+00' AS "timestamp" FROM run
