WITH sizes AS (
    SELECT year, concat(greatest(width, height), ' x ', least(width, height)) AS image_size, count(*) AS images
    FROM {{parts/images}}
    GROUP BY ALL
)
SELECT make_timestamptz(year, 1, 1, 0, 0, 0, 'UTC') AS date_published,
       first(image_size ORDER BY images DESC, image_size) AS image_size,
       max(images) AS count,
       CAST(1 AS BIGINT) AS row_number
FROM sizes
GROUP BY year
