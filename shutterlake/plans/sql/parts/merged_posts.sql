-- The post table after the records are applied, without the ids of new posts, which are free to choose.
SELECT url, id AS stored_id, title, date_published, date_modified, tags, 'kept' AS action
FROM blog_posts ANTI JOIN post_records USING (url)
UNION ALL
SELECT url, p.id, r.title, r.date_published, r.date_modified, r.tags,
       CASE WHEN p.id IS NULL THEN 'inserted'
            WHEN (p.title, p.date_published, p.date_modified, p.tags)
                 IS NOT DISTINCT FROM (r.title, r.date_published, r.date_modified, r.tags) THEN 'unchanged'
            ELSE 'updated' END
FROM {{parts/newest_post_records}} r
LEFT JOIN blog_posts p USING (url)
