WITH shots AS (SELECT DISTINCT url, exif_date_time AT TIME ZONE 'UTC' AS taken FROM blog_images),
cells AS (
    SELECT CAST(cell // 24 + 1 AS INTEGER) AS weekday, CAST(cell % 24 AS INTEGER) AS hour, count(taken) AS shots
    FROM range(168) AS week(cell)
    LEFT JOIN shots ON cell = (isodow(taken) - 1) * 24 + hour(taken)
    GROUP BY cell
)
SELECT weekday, hour, shots, printf('#30%02x%02x', CAST(floor(255 - s) AS INTEGER), CAST(floor(s) AS INTEGER)) AS color
FROM (SELECT *, coalesce(shots / nullif(max(shots) OVER (), 0) * 250, 0) AS s FROM cells)
