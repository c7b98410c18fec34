WITH shots AS (SELECT exif_iso, year FROM {{parts/images}}),
settings AS (
    SELECT exif_iso, count(*) AS total,
           CASE WHEN regexp_full_match(exif_iso, ' *[-+]?[0-9]+ *') THEN TRY_CAST(exif_iso AS INTEGER) END AS number
    FROM shots GROUP BY exif_iso
),
matrix AS (
    PIVOT shots ON year IN (2008, 2009, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017, 2018, 2019)
    USING count(*) GROUP BY exif_iso
)
SELECT matrix.*, total, CAST(row_number() OVER (ORDER BY number NULLS LAST, exif_iso) AS INTEGER) AS position
FROM matrix JOIN settings USING (exif_iso)
WHERE total >= 100
