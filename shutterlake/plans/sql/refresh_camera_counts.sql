WITH final_years AS (
    SELECT stored_id AS post_id, CAST(year(date_published AT TIME ZONE 'UTC') AS INTEGER) AS final_year
    FROM {{parts/merged_posts}}
),
kept AS (SELECT *, year IS DISTINCT FROM final_year AS moves FROM {{parts/images}} JOIN final_years USING (post_id)),
events AS (
    SELECT exif_camera_model, year, moves, 'before' AS side FROM kept
    UNION ALL SELECT exif_camera_model, final_year, moves, 'after' FROM kept
    UNION ALL
    SELECT exif_camera_model, final_year, false, 'new' FROM {{parts/added_images}} JOIN final_years USING (post_id)
)
SELECT exif_camera_model, year,
       count(*) FILTER (side = 'before') AS images_before,
       count(*) FILTER (side = 'before' AND moves) AS moved_out,
       count(*) FILTER (side = 'after' AND moves) AS moved_in,
       count(*) FILTER (side = 'new') AS added,
       count(*) FILTER (side <> 'before') AS images_after
FROM events
WHERE exif_camera_model IS NOT NULL
GROUP BY ALL
