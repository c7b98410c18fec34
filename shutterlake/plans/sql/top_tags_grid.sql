WITH top AS {{top_tags_ranked}},
grid AS (
    SELECT tag, unnest((SELECT list(year) FROM (SELECT DISTINCT year FROM top))) AS year
    FROM (SELECT DISTINCT tag FROM top)
)
SELECT tag, printf('%04d', year) AS year, coalesce(uses, 0) AS tags_count, rank
FROM grid LEFT JOIN top USING (tag, year)
