WITH shots AS (SELECT exif_camera_model, exif_date_time, year FROM {{parts/images}}),
cameras AS (
    SELECT exif_camera_model, count(*) AS total, min(exif_date_time) AS first_capture FROM shots GROUP BY ALL
),
matrix AS (
    PIVOT shots ON year IN (2008, 2009, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017, 2018, 2019)
    USING count(*) GROUP BY exif_camera_model
)
SELECT matrix.*, total,
       CAST(row_number() OVER (ORDER BY first_capture NULLS LAST, exif_camera_model) AS INTEGER) AS position
FROM matrix JOIN cameras USING (exif_camera_model)
WHERE total >= 500
