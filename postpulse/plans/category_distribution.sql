-- Post count per exact category over all posts, largest first.
SELECT category, count(*)::BIGINT AS count
FROM posts
GROUP BY category
ORDER BY count DESC, category ASC NULLS LAST
