WITH records AS (
    SELECT DISTINCT *,
           [TRY_CAST(field AS INTEGER) FOR field IN regexp_extract_all(exif_date_time, '[0-9]+')] || [0] AS f,
           regexp_full_match(
               exif_date_time,
               '(?i)\d{4}(-\d\d?-|:\d\d?:)\d\d?([\s\v\x85\pZ]+\d\d?:\d\d?:\d\d?|T\d\d?:\d\d?:\d\d?Z?)'
               || '|\d{4}-\d\d?-\d\d?T\d\d?:\d\d?Z'
           ) AS fits
    FROM image_records
),
texts AS (
    SELECT record_id,
           CASE WHEN regexp_matches(COLUMNS('^exif_.*'), '[^\s\v\x85\pZ]') THEN COLUMNS('^exif_.*') END AS '\0',
           CASE WHEN fits AND f[1] > 0 AND f[4] < 24 AND f[5] < 60 AND f[6] < 60
                THEN TRY(make_timestamp(f[1], f[2], f[3], f[4], f[5], f[6])) AT TIME ZONE 'UTC' END AS taken
    FROM records
)
SELECT record_id, exif_camera_model, exif_focal_length, exif_exposure_time, taken AS exif_date_time,
       exif_aperture_value, exif_iso
FROM texts
