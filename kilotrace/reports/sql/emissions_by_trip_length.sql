-- CO2 per category and length band.
SELECT *, sum(co2_kg) OVER (PARTITION BY main_mode_std ORDER BY band_from_km) AS cumulative_co2_kg,
    100 * cumulative_co2_kg / nullif(sum(co2_kg) OVER (PARTITION BY main_mode_std), 0) AS cumulative_pct
FROM (
    SELECT main_mode_std,
        list_max([km FOR km IN [0, 1, 2, 5, 10, 20, 50, 100] IF km <= trip_distance_km]) AS band_from_km,
        count(*) AS trip_count, sum(trip_distance_km) AS distance_km, sum(trip_co2_g) / 1000 AS co2_kg
    FROM trip_emissions
    GROUP BY 1, 2
)
