-- Alerts of all scheduled runs: every topic that ever trends is looked at in every run.
WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY as_of, run_id) AS n FROM analysis_runs
), trends AS (
    SELECT r.n, p.title,
        (sum(engagement.score) * 0.4::DOUBLE + (count(*) * 50) * 0.3::DOUBLE
            + (sum(engagement.num_comments) * 5) * 0.3::DOUBLE) / 100.0::DOUBLE AS score,
        ((epoch_us(max(p."timestamp")) // 1000000) - (epoch_us(min(p."timestamp")) // 1000000)) / 3600.0::DOUBLE AS hours,
        count(*) AS mentions
    FROM runs r
    JOIN posts p ON p."timestamp" < r.as_of AND p."timestamp" >= r.as_of - to_hours(r.window_hours)
    GROUP BY r.n, r.min_mentions, p.title
    HAVING count(*) >= r.min_mentions
), grid AS (
    SELECT t.title, r.n, r.run_id, r.as_of, s.score,
        coalesce(CASE WHEN s.hours > 0 THEN s.mentions / s.hours ELSE s.mentions END >= 1.5, false) AS fast,
        coalesce(s.score >= 3.0, false) AS strong
    FROM (SELECT DISTINCT title FROM trends) t
    CROSS JOIN runs r
    LEFT JOIN trends s ON s.n = r.n AND s.title IS NOT DISTINCT FROM t.title
), states AS (
    SELECT *, coalesce(last_value(CASE WHEN fast AND strong THEN 1 WHEN NOT fast AND NOT strong THEN 0 END IGNORE NULLS)
        OVER (PARTITION BY title ORDER BY n ROWS UNBOUNDED PRECEDING), 0) AS open
    FROM grid
), turns AS (
    SELECT *, open = 1 AND lag(open, 1, 0) OVER (PARTITION BY title ORDER BY n) = 0 AS opens FROM states
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY title ORDER BY n ROWS UNBOUNDED PRECEDING) AS alert FROM turns
)
SELECT title AS topic,
    min_by(run_id, n) AS opened_run,
    min(as_of) AS opened_at,
    min(as_of) FILTER (WHERE open = 0) AS closed_at,
    CASE WHEN bool_or(open = 0) THEN 'closed' ELSE 'active' END AS status,
    count(*) FILTER (WHERE open = 1) AS runs,
    max(score) FILTER (WHERE open = 1) AS peak_score
FROM numbered
WHERE alert > 0
GROUP BY title, alert
