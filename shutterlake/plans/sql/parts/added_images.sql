-- The image records that enter the table, without their ids, which are free to choose.
SELECT r.post_id, r.url, record_id, r.file_size, r.width, r.height, cleaned.* EXCLUDE (record_id)
FROM (FROM image_records ANTI JOIN blog_images USING (post_id, url)) r
JOIN {{clean_exif_values}} cleaned USING (record_id)
WHERE r.url IS NOT NULL AND r.post_id IN (SELECT id FROM blog_posts)
QUALIFY row_number() OVER (PARTITION BY r.post_id, r.url ORDER BY record_id) = 1
