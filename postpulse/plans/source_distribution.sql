-- Post count and summed score per exact source over all posts.
SELECT source, count(*)::BIGINT AS count, coalesce(sum(engagement.score), 0)::BIGINT AS total_engagement
FROM posts
GROUP BY source
