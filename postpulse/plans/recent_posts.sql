-- Posts made in the hour before 2026-03-15 00:00 UTC or later.
SELECT post_id, source, subreddit, title, content, url, author, "timestamp", engagement, category, collected_at
FROM posts
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 23:00:00+00'
