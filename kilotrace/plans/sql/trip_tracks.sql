-- The ends, length, detour and longest gap of each track.
SELECT
    * EXCLUDE (max_gap_s),
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(last_lat - first_lat) / 2), 2)
        + cos(radians(first_lat)) * cos(radians(last_lat)) * pow(sin(radians(last_lon - first_lon) / 2), 2)
    ))) AS direct_km,
    path_km / nullif(direct_km, 0) AS detour,
    max_gap_s
FROM (
    SELECT
        id, tripkey, count(*) AS point_count,
        min(local_ts) AS first_ts, arg_min(lat, point_no) AS first_lat, arg_min(lon, point_no) AS first_lon,
        max(local_ts) AS last_ts, arg_max(lat, point_no) AS last_lat, arg_max(lon, point_no) AS last_lon,
        sum(if(point_no = 1, 0, 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)
        ))))) AS path_km,
        max(date_diff('second', prev_ts, local_ts)) AS max_gap_s
    FROM track_points
    GROUP BY id, tripkey
)
