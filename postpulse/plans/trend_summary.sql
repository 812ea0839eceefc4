-- Console summary of the run at 2026-03-15 00:00 UTC: top 10 trends and top 20 keywords.
WITH w AS (
    SELECT * FROM posts WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 21:00:00+00'
), t AS (
    SELECT title, count(*)::BIGINT AS mentions,
        (sum(engagement.score)::BIGINT * 0.4::DOUBLE + (count(*)::BIGINT * 50) * 0.3::DOUBLE
         + (sum(engagement.num_comments)::BIGINT * 5) * 0.3::DOUBLE) / 100.0::DOUBLE AS trend_score,
        ((epoch_us(max("timestamp")) // 1000000) - (epoch_us(min("timestamp")) // 1000000)) / 3600.0::DOUBLE AS span
    FROM w GROUP BY title HAVING count(*) >= 5
), tr AS (
    SELECT 'trend' AS section,
        row_number() OVER (ORDER BY trend_score DESC NULLS LAST, title ASC NULLS LAST)::INTEGER AS rank,
        title AS name, trend_score, mentions,
        CASE WHEN trend_score >= 10 THEN 'viral' WHEN trend_score >= 5 THEN 'rising'
             WHEN trend_score >= 2 THEN 'emerging' ELSE 'normal' END AS status,
        CASE WHEN span > 0 THEN mentions / span ELSE mentions::DOUBLE END AS velocity,
        NULL::BIGINT AS frequency, NULL::BIGINT AS total_engagement
    FROM t
), tok AS (
    SELECT unnest(string_split(lower(title), ' ')) AS word, engagement.score AS score FROM w WHERE title IS NOT NULL
), kw AS (
    SELECT word, count(*)::BIGINT AS frequency, sum(score)::BIGINT AS total_engagement
    FROM tok
    WHERE length(word) > 3
      AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from',
                       'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'new', 'this', 'that')
    GROUP BY word
), kr AS (
    SELECT 'keyword' AS section, row_number() OVER (ORDER BY frequency DESC, word ASC)::INTEGER AS rank,
        word AS name, NULL::DOUBLE AS trend_score, NULL::BIGINT AS mentions, NULL::VARCHAR AS status,
        NULL::DOUBLE AS velocity, frequency, total_engagement
    FROM kw
)
SELECT * FROM tr WHERE rank <= 10
UNION ALL
SELECT * FROM kr WHERE rank <= 20
