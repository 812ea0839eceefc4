-- Per-run counts of replaying the run schedule in as_of order, each run merging into the store the previous left.
-- A run's trend updates a stored topic when the topic was in the initial store or found by an earlier run.
WITH runs AS (
    SELECT run_id, as_of, window_hours, min_mentions,
        row_number() OVER (ORDER BY as_of, run_id) AS run_order
    FROM analysis_runs
), w AS (
    SELECT r.run_order, r.min_mentions, p.title, p.engagement.score AS score
    FROM runs r
    JOIN posts p
      ON p."timestamp" >= r.as_of - to_hours(r.window_hours) AND p."timestamp" < r.as_of
), window_posts AS (
    SELECT run_order, count(*) AS n FROM w GROUP BY run_order
), found AS (
    SELECT run_order, title FROM w GROUP BY run_order, title, min_mentions HAVING count(*) >= min_mentions
), firsts AS (
    SELECT title, min(run_order) AS first_order FROM found GROUP BY title
), flagged AS (
    SELECT f.run_order,
        (EXISTS (SELECT 1 FROM trend_store s WHERE s.topic IS NOT DISTINCT FROM f.title)
         OR x.first_order < f.run_order) AS is_update
    FROM found f JOIN firsts x ON f.title IS NOT DISTINCT FROM x.title
), merges AS (
    SELECT run_order, count(*) FILTER (WHERE is_update) AS updated, count(*) FILTER (WHERE NOT is_update) AS inserted
    FROM flagged GROUP BY run_order
), words AS (
    SELECT run_order, unnest(string_split(lower(title), ' ')) AS word FROM w WHERE title IS NOT NULL
), keyword_counts AS (
    SELECT run_order, least(count(DISTINCT word), 50) AS keywords
    FROM words
    WHERE length(word) > 3
      AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'from',
                       'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'new', 'this', 'that')
    GROUP BY run_order
), per_run AS (
    SELECT r.run_order, r.run_id, r.as_of,
        coalesce(p.n, 0) AS posts_in_window,
        coalesce(m.updated, 0) AS updated,
        coalesce(m.inserted, 0) AS inserted,
        coalesce(k.keywords, 0) AS keywords
    FROM runs r
    LEFT JOIN window_posts p USING (run_order)
    LEFT JOIN merges m USING (run_order)
    LEFT JOIN keyword_counts k USING (run_order)
)
SELECT run_id, as_of,
    posts_in_window::BIGINT AS posts_in_window,
    (updated + inserted)::BIGINT AS trends,
    updated::BIGINT AS updated,
    inserted::BIGINT AS inserted,
    ((SELECT count(*) FROM trend_store)
        + coalesce(sum(inserted) OVER (ORDER BY run_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        - updated)::BIGINT AS kept,
    keywords::BIGINT AS keywords
FROM per_run
ORDER BY run_order
