-- Distance and CO2 per trip and labels.
SELECT id, tripkey, main_mode_std, trip_complexity, sum(distance_km) AS trip_distance_km, sum(co2_g) AS trip_co2_g
FROM trip_segments
GROUP BY ALL
