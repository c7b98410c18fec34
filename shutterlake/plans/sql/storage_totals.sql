WITH shown AS {{parts/images}},
levels AS (
    SELECT 'blog_year' AS level, blog, year, url, file_size FROM shown
    UNION ALL SELECT 'blog', blog, NULL, url, file_size FROM shown
    UNION ALL SELECT 'year', NULL, year, url, file_size FROM shown
    UNION ALL SELECT 'all', NULL, NULL, url, file_size FROM shown
),
marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY level, blog, year, url ORDER BY coalesce(file_size, 0) DESC) = 1 AS largest
    FROM levels
)
SELECT level, blog, year, count(*) AS images, CAST(coalesce(sum(file_size), 0) AS BIGINT) AS shown_bytes,
       count(DISTINCT url) AS files, CAST(coalesce(sum(file_size) FILTER (largest), 0) AS BIGINT) AS file_bytes
FROM marked
GROUP BY ALL
