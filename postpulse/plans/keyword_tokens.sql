-- Kept title tokens of posts made in the 3 hours before 2026-03-15 00:00 UTC.
WITH w AS (
    SELECT unnest(string_split(lower(title), ' ')) AS word, "timestamp", engagement.score AS score
    FROM posts
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00' AND title IS NOT NULL
)
SELECT word, "timestamp", score
FROM w
WHERE length(word) > 3
  AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from',
                   'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'new', 'this', 'that')
