WITH uses AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS posts FROM {{parts/post_tags}})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts
HAVING count(*) >= 5
