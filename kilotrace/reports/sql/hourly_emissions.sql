-- Distance and CO2 by weekday, hour and category.
SELECT isodow(local_ts)::INTEGER AS weekday, hour(local_ts)::INTEGER AS hour_of_day, main_mode_std,
    count(DISTINCT (id, tripkey)) AS trip_count, sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
FROM trip_segments
GROUP BY ALL
