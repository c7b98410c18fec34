-- The winning record of each address.
SELECT *
FROM post_records
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, record_id DESC) = 1
