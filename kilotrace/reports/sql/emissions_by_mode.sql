-- Distance and CO2 by category and complexity.
SELECT *, 100 * distance_km / sum(distance_km) OVER () AS distance_pct,
    100 * co2_kg / nullif(sum(co2_kg) OVER (), 0) AS co2_pct
FROM (
    SELECT main_mode_std, trip_complexity, count(*) AS trip_count, count(DISTINCT id) AS people,
        sum(trip_distance_km) AS distance_km, sum(trip_co2_g) / 1000 AS co2_kg
    FROM trip_emissions
    GROUP BY ALL
)
