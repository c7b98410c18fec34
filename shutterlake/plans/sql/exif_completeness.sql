WITH texts AS (SELECT year, CAST(COLUMNS('^(file_size|width|height|exif_.*)$') AS VARCHAR) FROM {{parts/images}})
SELECT year, field, count(*) AS images, count(value) AS filled, count(DISTINCT value) AS distinct_values,
       filled / images AS share
FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (year))))
GROUP BY year, field
