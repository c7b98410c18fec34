WITH shots AS (
    SELECT *, epoch_us(exif_date_time) - lag(epoch_us(exif_date_time)) OVER in_order > 7200000000 AS opens
    FROM {{parts/images}}
    WHERE exif_camera_model IS NOT NULL AND exif_date_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY blog, exif_camera_model ORDER BY exif_date_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY blog, exif_camera_model ORDER BY exif_date_time) AS session
    FROM shots
)
SELECT blog, exif_camera_model, min(exif_date_time) AS started, max(exif_date_time) AS ended,
       count(DISTINCT url) AS files, count(DISTINCT post_id) AS posts, min(date_published) AS first_published
FROM numbered
GROUP BY blog, exif_camera_model, session
