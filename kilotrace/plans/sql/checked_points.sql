-- Every raw GPS row with its typed fields and the first rule that it breaks.
SELECT
    *,
    CASE WHEN file_name LIKE '_%.csv' THEN left(file_name, -4) END AS id,
    CASE WHEN regexp_full_match(local_datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND NOT starts_with(local_datetime, '0000') THEN try_cast(local_datetime AS TIMESTAMP) END AS local_ts,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(latitude AS DOUBLE)) THEN try_cast(latitude AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(longitude AS DOUBLE)) THEN try_cast(longitude AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(speed, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(speed AS DOUBLE)) THEN try_cast(speed AS DOUBLE) END AS speed_kmh,
    CASE
        WHEN id IS NULL THEN 'file_name'
        WHEN local_ts IS NULL THEN 'timestamp'
        WHEN lat IS NULL OR lat NOT BETWEEN -90 AND 90 THEN 'latitude'
        WHEN lon IS NULL OR lon NOT BETWEEN -180 AND 180 THEN 'longitude'
        WHEN speed_kmh IS NULL OR speed_kmh < 0 THEN 'speed'
        ELSE 'ok'
    END AS outcome
FROM gps_points
