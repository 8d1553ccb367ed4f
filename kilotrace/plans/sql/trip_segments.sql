-- The moves between consecutive points of each trip.
SELECT
    *,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(lat - prev_lat) / 2), 2)
        + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)
    ))) AS distance_km,
    CASE main_mode_std
        WHEN 'Car' THEN 194 WHEN 'Coach' THEN 127 WHEN 'Minibus' THEN 715 WHEN 'Motorcycle' THEN 118
        WHEN 'Plane contrail' THEN 285 WHEN 'Train' THEN 61 ELSE 0
    END::DOUBLE AS co2_g_per_km,
    distance_km * co2_g_per_km AS co2_g
FROM (
    SELECT id, tripkey, local_ts, lat, lon,
        lag(local_ts) OVER trip AS prev_ts, lag(lat) OVER trip AS prev_lat, lag(lon) OVER trip AS prev_lon,
        main_mode_std, trip_complexity
    FROM matched_points
    WHERE tripkey IS NOT NULL
    WINDOW trip AS (PARTITION BY id, tripkey ORDER BY local_ts, lat, lon, main_mode_std NULLS LAST, trip_complexity)
)
WHERE prev_ts IS NOT NULL AND distance_km > 0
