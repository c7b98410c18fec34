WITH marked AS (
    SELECT *, {title: title, published: date_published, modified: date_modified, tags: tags} AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY url ORDER BY scraped_at, record_id) AS changed
    FROM (SELECT DISTINCT * FROM post_records WHERE url IS NOT NULL)
),
numbered AS (
    SELECT *, CAST(count_if(changed) OVER (PARTITION BY url ORDER BY scraped_at, record_id) AS INTEGER) AS version
    FROM marked
)
SELECT url, version, title, date_published, date_modified, tags, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS records
FROM numbered
GROUP BY url, version, title, date_published, date_modified, tags
