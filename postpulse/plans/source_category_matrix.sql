-- Post count and summed score per exact (source, category) pair over all posts.
SELECT source, category, count(*)::BIGINT AS count, coalesce(sum(engagement.score), 0)::BIGINT AS total_engagement
FROM posts
GROUP BY source, category
