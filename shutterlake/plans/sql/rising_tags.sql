WITH counts AS (SELECT year, tag, count(*) AS posts FROM {{parts/post_tags}} GROUP BY ALL)
SELECT c.*, coalesce(earlier.posts, 0) AS previous_posts, c.posts - previous_posts AS gain,
       rank() OVER (PARTITION BY c.year ORDER BY gain DESC) AS rank
FROM counts c
LEFT JOIN counts earlier ON earlier.tag = c.tag AND earlier.year = c.year - 1
WHERE c.year - 1 IN (SELECT year FROM {{parts/posts}})
QUALIFY gain > 0 AND rank <= 5
