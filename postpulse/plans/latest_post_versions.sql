-- One row per url: the row collected last (null collection time lowest, then largest post_id), and the row count.
WITH ranked AS (
    SELECT *,
        count(*) OVER (PARTITION BY url) AS versions,
        row_number() OVER (PARTITION BY url ORDER BY collected_at DESC NULLS LAST, post_id DESC) AS rn
    FROM posts
    WHERE url IS NOT NULL
)
SELECT post_id, source, subreddit, title, content, url, author, "timestamp", engagement, category, collected_at,
    versions::BIGINT AS versions
FROM ranked
WHERE rn = 1
