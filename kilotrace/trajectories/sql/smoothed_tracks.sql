-- Tracks under a running median of up to five points.
SELECT
    id, tripkey, point_no, local_ts, new_lat AS lat, new_lon AS lon,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(new_lat - old_lat) / 2), 2)
        + cos(radians(old_lat)) * cos(radians(new_lat)) * pow(sin(radians(new_lon - old_lon) / 2), 2)
    ))) AS shift_km
FROM (
    SELECT
        id, tripkey, point_no, local_ts, lat AS old_lat, lon AS old_lon,
        least(2, point_no - 1, track_size - point_no) AS reach,
        [lat, median(lat) OVER three, median(lat) OVER five][reach + 1] AS new_lat,
        [lon, median(lon) OVER three, median(lon) OVER five][reach + 1] AS new_lon
    FROM track_points
    WINDOW three AS (PARTITION BY id, tripkey ORDER BY point_no ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
        five AS (PARTITION BY id, tripkey ORDER BY point_no ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
