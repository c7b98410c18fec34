-- Posts with their blog, UTC year and set of subject tags.
SELECT *,
       lower(regexp_extract(url, '://([^/]*)', 1)) AS blog,
       CAST(year(date_published AT TIME ZONE 'UTC') AS INTEGER) AS year,
       coalesce(list_distinct([tag FOR tag IN tags IF tag <> 'p-news']), []) AS tag_set
FROM blog_posts
