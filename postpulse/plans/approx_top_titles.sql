-- Titles holding at least 0.09% of all titled posts (the lower bound phi - eps), with exact counts.
WITH counts AS (
    SELECT title, count(*)::BIGINT AS mentions FROM posts WHERE title IS NOT NULL GROUP BY title
)
SELECT title, mentions FROM counts
WHERE mentions * 10000 >= 9 * (SELECT count(*) FROM posts WHERE title IS NOT NULL)
