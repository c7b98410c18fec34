WITH ratios AS (
    SELECT exif_camera_model, year,
           [string_split(text || '/1', '/') FOR text IN [exif_aperture_value, exif_exposure_time, exif_iso]
            IF regexp_full_match(text, '0*[1-9][0-9]*(/0*[1-9][0-9]*)?')] AS parts
    FROM {{parts/images}}
),
exposures AS (
    SELECT *, log2(100 * v[1] * v[1] / (v[2] * v[3])) AS ev
    FROM (SELECT *, [CAST(part[1] AS DOUBLE) / CAST(part[2] AS DOUBLE) FOR part IN parts] AS v FROM ratios)
    WHERE len(parts) = 3
)
SELECT exif_camera_model, year, count(*) AS images, avg(ev) AS mean_ev,
       count(*) FILTER (ev < 5.5) AS dim_images, count(*) FILTER (ev > 10.5) AS bright_images
FROM exposures
GROUP BY ALL
