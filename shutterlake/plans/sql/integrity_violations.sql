WITH posts AS (
    SELECT 'blog_posts' AS source, id AS row_id, url FROM blog_posts
    UNION SELECT 'post_records', record_id, url FROM post_records
),
images AS (
    SELECT 'blog_images' AS source, id AS row_id, post_id, url FROM blog_images
    UNION SELECT 'image_records', record_id, post_id, url FROM image_records
)
SELECT source, row_id, 'duplicate_key' AS rule, count(*) OVER (PARTITION BY url) AS group_size
FROM posts WHERE url IS NOT NULL QUALIFY group_size > 1
UNION ALL
SELECT source, row_id, 'duplicate_key', count(*) OVER (PARTITION BY post_id, url) AS group_size
FROM images WHERE url IS NOT NULL AND post_id IS NOT NULL QUALIFY group_size > 1
UNION ALL SELECT source, row_id, 'null_url', NULL FROM posts WHERE url IS NULL
UNION ALL SELECT source, row_id, 'null_url', NULL FROM images WHERE url IS NULL
UNION ALL SELECT source, row_id, 'null_post_id', NULL FROM images WHERE post_id IS NULL
UNION ALL
SELECT source, row_id, 'unknown_post', NULL
FROM images WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM blog_posts)
