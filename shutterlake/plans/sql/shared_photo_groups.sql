WITH RECURSIVE shared AS (
    SELECT post_id, url FROM blog_images QUALIFY count(*) OVER (PARTITION BY url) BETWEEN 2 AND 10
),
reach(post_id, other) AS (
    SELECT post_id, post_id FROM shared
    UNION
    SELECT onward.post_id, reach.other
    FROM reach JOIN shared USING (post_id) JOIN shared onward USING (url)
    WHERE reach.other < onward.post_id
)
SELECT post_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach
GROUP BY post_id
