-- Track positions at whole minutes.
WITH steps AS (
    SELECT id, tripkey, local_ts, lat, lon,
        lead(local_ts) OVER track AS next_ts, lead(lat) OVER track AS next_lat, lead(lon) OVER track AS next_lon
    FROM track_points
    WHERE prev_ts IS DISTINCT FROM local_ts
    WINDOW track AS (PARTITION BY id, tripkey ORDER BY local_ts)
), between_fixes AS (
    SELECT *, date_diff('second', local_ts, minute_ts) / date_diff('second', local_ts, next_ts) AS progress
    FROM (
        SELECT *, unnest(generate_series(date_trunc('minute', local_ts), next_ts, INTERVAL 1 MINUTE)) AS minute_ts
        FROM steps
        WHERE date_diff('second', local_ts, next_ts) <= 300
    )
    WHERE minute_ts > local_ts AND minute_ts < next_ts
)
SELECT id, tripkey, local_ts AS minute_ts, lat, lon, false AS interpolated FROM steps WHERE second(local_ts) = 0
UNION ALL
SELECT id, tripkey, minute_ts, lat + (next_lat - lat) * progress, lon + (next_lon - lon) * progress, true
FROM between_fixes
