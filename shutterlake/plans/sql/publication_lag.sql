WITH lags AS (
    SELECT year, epoch_us(date_published) - epoch_us(exif_date_time) AS micros,
           micros // 1000000 - CAST(micros % 1000000 < 0 AS INTEGER) AS lag
    FROM {{parts/images}}
    WHERE lag IS NOT NULL
),
placed AS (
    SELECT *, 100 * row_number() OVER (PARTITION BY year, lag < 0 ORDER BY lag) AS place,
           count(*) OVER (PARTITION BY year, lag < 0) AS total
    FROM lags
)
SELECT year, count(*) AS images, count(*) FILTER (lag < 0) AS negative,
       count(*) FILTER (lag >= 0 AND lag < 86400) AS within_day,
       min(lag) FILTER (lag >= 0 AND place >= 50 * total) AS median_seconds,
       min(lag) FILTER (lag >= 0 AND place >= 90 * total) AS p90_seconds,
       min(lag) FILTER (lag >= 0 AND place >= 99 * total) AS p99_seconds
FROM placed
GROUP BY year
