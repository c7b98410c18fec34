SELECT year, tag, count(*) AS uses, rank() OVER (PARTITION BY year ORDER BY uses DESC) AS rank
FROM {{parts/posts}}, unnest(tags) AS element(tag)
WHERE tag <> 'p-news'
GROUP BY year, tag
QUALIFY rank <= 5
