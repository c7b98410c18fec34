WITH matrices AS (
    SELECT 'cameras' AS report, * RENAME (exif_camera_model AS label) FROM {{cameras_by_year}}
    UNION ALL SELECT 'iso', * FROM {{iso_by_year}}
    UNION ALL SELECT 'posts', *, NULL, 1 FROM {{posts_by_year}}
),
cells AS (UNPIVOT matrices ON COLUMNS('^[0-9]+$') INTO NAME year VALUE value)
SELECT report, label, CAST(year AS INTEGER) AS year, position, value,
       printf('#30%02x%02x', CAST(floor(255 - s) AS INTEGER), CAST(floor(s) AS INTEGER)) AS color
FROM (SELECT *, coalesce(value / nullif(max(value) OVER (PARTITION BY report), 0) * 250, 0) AS s FROM cells)
