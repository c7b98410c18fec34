WITH counts AS (
    SELECT tag, exif_camera_model, count(*) AS images, count(DISTINCT post_id) AS posts
    FROM (SELECT post_id, exif_camera_model, unnest(tag_set) AS tag FROM {{parts/images}})
    WHERE exif_camera_model IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(sum(images) OVER (PARTITION BY tag) AS BIGINT) AS tag_images, images / tag_images AS share,
       rank() OVER (PARTITION BY tag ORDER BY images DESC) AS rank
FROM counts
QUALIFY tag_images >= 100 AND rank <= 3
