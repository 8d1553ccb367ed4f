-- Each point once, with the values of its latest upload.
SELECT id, local_ts, lat, lon, speed, valid, upload_id
FROM (
    SELECT id, local_ts, lat, lon, speed_kmh AS speed, valid, upload_id, received_at
    FROM checked_uploads
    WHERE outcome = 'ok'
    UNION ALL
    SELECT *, NULL, NULL FROM valid_points
)
QUALIFY row_number() OVER (
    PARTITION BY id, local_ts, lat, lon
    ORDER BY received_at DESC NULLS LAST, upload_id DESC NULLS LAST, speed DESC, valid DESC NULLS LAST
) = 1
