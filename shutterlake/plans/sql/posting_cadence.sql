WITH active AS (
    SELECT blog, CAST(date_trunc('month', date_published AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS posts
    FROM {{parts/posts}}
    WHERE year IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT blog, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM active GROUP BY blog
)
SELECT blog, month, coalesce(active.posts, 0) AS posts,
       CAST(coalesce(sum(active.posts) OVER (so_far ROWS 11 PRECEDING), 0) AS BIGINT) AS last_12_months,
       CAST(sum(active.posts) OVER so_far AS BIGINT) AS posts_to_date,
       CAST(date_diff('month', max(active.month) OVER so_far, month) AS INTEGER) AS silent_months
FROM calendar LEFT JOIN active USING (blog, month)
WINDOW so_far AS (PARTITION BY blog ORDER BY month)
