WITH main AS (
    SELECT blog, post_id, date_published, exif_camera_model AS camera
    FROM {{parts/images}}
    WHERE exif_camera_model IS NOT NULL AND year IS NOT NULL
    GROUP BY blog, post_id, date_published, camera
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, camera) = 1
),
marked AS (
    SELECT *, camera IS DISTINCT FROM lag(camera) OVER (PARTITION BY blog ORDER BY date_published, post_id) AS changed
    FROM main
),
numbered AS (
    SELECT *, CAST(count_if(changed) OVER (PARTITION BY blog ORDER BY date_published, post_id) AS INTEGER) AS spell
    FROM marked
)
SELECT blog, spell, camera, lag(camera) OVER (PARTITION BY blog ORDER BY spell) AS previous_camera,
       count(*) AS posts, min(date_published) AS first_published, max(date_published) AS last_published
FROM numbered
GROUP BY blog, spell, camera
