WITH showings AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY date_published NULLS LAST, post_id) AS place
    FROM {{parts/images}}
)
SELECT url, count(DISTINCT post_id) AS posts, count(DISTINCT blog) AS blogs, arg_min(post_id, place) AS first_post_id,
       min(date_published) AS first_published, max(date_published) AS last_published,
       CAST(coalesce(sum(file_size) FILTER (place > 1), 0) AS BIGINT) AS repeat_bytes
FROM showings
GROUP BY url
HAVING posts >= 2
