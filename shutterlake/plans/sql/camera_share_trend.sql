WITH shares AS (
    SELECT exif_camera_model, year, count(*) AS images, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM {{parts/images}}
    WHERE exif_camera_model IS NOT NULL AND year IS NOT NULL
    GROUP BY exif_camera_model, year
)
SELECT s.*, rank() OVER (PARTITION BY s.year ORDER BY s.images DESC) AS rank,
       CASE WHEN s.year - 1 IN (SELECT year FROM shares) THEN coalesce(earlier.share, 0) END AS previous_share,
       CAST(sum(s.images) OVER (PARTITION BY s.exif_camera_model ORDER BY s.year) AS BIGINT) AS images_to_date
FROM shares s
LEFT JOIN shares earlier ON earlier.exif_camera_model = s.exif_camera_model AND earlier.year = s.year - 1
