-- Distance and CO2 per person and trip along paths that are told apart by trip key alone.
SELECT id, tripkey, main_mode_std, trip_complexity, sum(km) AS trip_distance_km, sum(km * g_per_km) AS trip_co2_g
FROM (
    SELECT
        *,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)
        ))) AS km,
        CASE main_mode_std
            WHEN 'Car' THEN 194 WHEN 'Coach' THEN 127 WHEN 'Minibus' THEN 715 WHEN 'Motorcycle' THEN 118
            WHEN 'Plane contrail' THEN 285 WHEN 'Train' THEN 61 ELSE 0
        END::DOUBLE AS g_per_km
    FROM (
        SELECT *, lag(lat) OVER route AS prev_lat, lag(lon) OVER route AS prev_lon
        FROM matched_points
        WINDOW route AS (
            PARTITION BY tripkey ORDER BY local_ts, lat, lon, id, main_mode_std NULLS LAST, trip_complexity NULLS LAST
        )
    )
    WHERE prev_lat IS NOT NULL AND km > 0
)
GROUP BY ALL
