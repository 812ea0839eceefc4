-- Title words making up at least 0.09% of all kept title tokens (the lower bound phi - eps), with exact counts.
WITH tokens AS (
    SELECT unnest(string_split(lower(title), ' ')) AS word FROM posts WHERE title IS NOT NULL
), kept AS (
    SELECT word FROM tokens
    WHERE length(word) > 3
      AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from',
                       'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'new', 'this', 'that')
), counts AS (
    SELECT word, count(*)::BIGINT AS frequency FROM kept GROUP BY word
)
SELECT word, frequency FROM counts
WHERE frequency * 10000 >= 9 * (SELECT count(*) FROM kept)
