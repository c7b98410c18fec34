WITH posts AS {{parts/posts}},
images AS {{parts/images}},
traits AS (
    SELECT blog, year, 'post' AS trait, '' AS value FROM posts
    UNION ALL SELECT blog, year, 'image', '' FROM images
    UNION ALL SELECT blog, year, 'camera', exif_camera_model FROM images
    UNION ALL SELECT blog, year, 'iso', exif_iso FROM images
    UNION ALL
    SELECT blog, year, 'size', greatest(width, height) || ' x ' || least(width, height)
    FROM images WHERE width IS NOT NULL AND height IS NOT NULL
    UNION ALL SELECT blog, year, 'tag', unnest([tag FOR tag IN tags IF tag <> 'p-news']) FROM posts
),
winners AS (
    SELECT blog, year, trait, value, count(*) AS uses FROM traits WHERE value IS NOT NULL
    GROUP BY blog, year, trait, value
    QUALIFY row_number() OVER (PARTITION BY blog, year, trait ORDER BY uses DESC, value) = 1
)
SELECT blog, year,
       max(uses) FILTER (trait = 'post') AS posts,
       coalesce(max(uses) FILTER (trait = 'image'), 0) AS images,
       max(value) FILTER (trait = 'camera') AS top_camera,
       max(value) FILTER (trait = 'iso') AS top_iso,
       max(value) FILTER (trait = 'size') AS top_size,
       max(value) FILTER (trait = 'tag') AS top_tag
FROM winners
GROUP BY blog, year
