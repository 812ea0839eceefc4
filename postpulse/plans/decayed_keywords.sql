-- Occurrences of every title word up to 2026-03-15 00:00 UTC and their weight, halved for each day of age.
WITH w AS (
    SELECT unnest(string_split(lower(title), ' ')) AS word,
        0.5 ^ ((epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us("timestamp")) / 86400000000.0::DOUBLE) AS weight
    FROM posts
    WHERE "timestamp" <= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND title IS NOT NULL
)
SELECT word, count(*)::BIGINT AS frequency, sum(weight)::DOUBLE AS weight
FROM w
WHERE length(word) > 3
  AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from',
                   'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'new', 'this', 'that')
GROUP BY word
