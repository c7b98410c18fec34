SELECT p.id AS post_id, count(i.id) AS images, CAST(coalesce(sum(file_size), 0) AS BIGINT) AS image_bytes,
       count(*) FILTER (width > height) AS landscape,
       count(*) FILTER (width < height) AS portrait,
       count(*) FILTER (width = height) AS square,
       list_sort(list_distinct(list(exif_camera_model))) AS cameras,
       min(exif_date_time) AS first_capture, max(exif_date_time) AS last_capture,
       first(i.url ORDER BY file_size DESC, i.id) FILTER (file_size IS NOT NULL) AS largest_url
FROM blog_posts p
LEFT JOIN blog_images i ON i.post_id = p.id
GROUP BY p.id
