WITH matrices AS (
    SELECT 'cameras_stat' AS view_name, * RENAME (exif_camera_model AS label) FROM {{cameras_by_year}}
    UNION ALL SELECT 'iso_stat', * FROM {{iso_by_year}}
    UNION ALL SELECT 'posts_stat', *, NULL, NULL FROM {{posts_by_year}}
)
SELECT view_name, label, heading, value
FROM (UNPIVOT matrices ON COLUMNS('^([0-9]+|total)$') INTO NAME heading VALUE value)
UNION ALL
SELECT 'most_popular_dimensions', image_size,
       coalesce(printf('%04d', year(date_published AT TIME ZONE 'UTC')), 'undated'), count
FROM {{popular_dimensions}}
