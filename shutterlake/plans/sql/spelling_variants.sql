WITH spellings AS (
    SELECT kind, spelling,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS folded,
           count(*) AS uses
    FROM (
        SELECT 'camera' AS kind, exif_camera_model AS spelling FROM blog_images
        UNION ALL SELECT 'tag', unnest(tags) FROM blog_posts
    )
    WHERE spelling IS NOT NULL
    GROUP BY kind, spelling
)
SELECT *, CAST(sum(uses) OVER family AS BIGINT) AS family_uses,
       first(spelling) OVER (family ORDER BY uses DESC, spelling) AS preferred
FROM spellings
WINDOW family AS (PARTITION BY kind, folded)
QUALIFY count(*) OVER family >= 2
