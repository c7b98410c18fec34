WITH uses AS (
    UNPIVOT {{parts/images}}
    ON exif_focal_length AS focal_length, exif_exposure_time AS exposure_time, exif_aperture_value AS aperture_value
    INTO NAME setting VALUE value
),
grid AS (
    SELECT setting, value, count(*) AS total, CAST(unnest(range(2008, 2020)) AS INTEGER) AS year
    FROM uses GROUP BY setting, value HAVING total >= 100
)
SELECT setting, value, year,
       CASE WHEN regexp_full_match(value, '[0-9]+') THEN CAST(value AS DOUBLE)
            WHEN regexp_full_match(value, '[0-9]+/[0-9]+')
            THEN CAST(split_part(value, '/', 1) AS DOUBLE) / nullif(CAST(split_part(value, '/', 2) AS DOUBLE), 0)
       END AS number,
       count(uses.id) AS images, total
FROM grid LEFT JOIN uses USING (setting, value, year)
GROUP BY setting, value, year, total
