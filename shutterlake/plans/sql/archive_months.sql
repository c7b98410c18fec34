WITH months AS (
    SELECT site_id, base_url, coalesce(from_year, 2006) AS first_year, coalesce(from_month, 1) AS first_month,
           unnest(range(coalesce(from_year, 2006) * 12, 2021 * 12)) AS number
    FROM blog_sites
)
SELECT site_id, CAST(number // 12 AS INTEGER) AS year, CAST(number % 12 + 1 AS INTEGER) AS month,
       printf('%s/%d/%02d', base_url, year, month) AS url, month >= first_month AS in_season
FROM months
WHERE year > first_year OR month >= first_month
