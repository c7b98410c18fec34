WITH shots AS (SELECT *, epoch_us(date_published) - epoch_us(exif_date_time) AS wait FROM {{parts/images}})
SELECT exif_camera_model, count(*) AS images, count(DISTINCT post_id) AS posts, count(DISTINCT url) AS files,
       min(exif_date_time) AS first_capture,
       min(exif_date_time) FILTER (wait BETWEEN 0 AND 1825 * 86400000000) AS first_credible,
       max(exif_date_time) FILTER (wait BETWEEN 0 AND 1825 * 86400000000) AS last_credible,
       count(*) FILTER (wait < 0) AS too_late,
       count(*) FILTER (wait > 1825 * 86400000000) AS too_early
FROM shots
WHERE exif_camera_model IS NOT NULL
GROUP BY exif_camera_model
