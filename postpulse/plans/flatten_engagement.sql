-- Every post with its engagement counters lifted to top-level columns.
SELECT post_id, title, "timestamp", engagement.score AS score, engagement.num_comments AS comments,
    engagement.upvote_ratio AS upvote_ratio
FROM posts
