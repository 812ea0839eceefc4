-- One row per distinct post_id (rows sharing an id are identical).
SELECT DISTINCT ON (post_id) post_id, source, subreddit, title, content, url, author, "timestamp", engagement,
    category, collected_at
FROM posts
