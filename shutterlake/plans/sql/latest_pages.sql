WITH fetches AS (SELECT DISTINCT * FROM crawl_pages),
kept AS (
    SELECT url, fetch_id, fetched_at, strlen(html) AS html_bytes FROM fetches WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
counts AS (
    SELECT url, count(*) AS fetches, count(*) - count(html) AS failures, count(DISTINCT html) AS versions
    FROM fetches GROUP BY url
)
SELECT * FROM counts LEFT JOIN kept USING (url)
