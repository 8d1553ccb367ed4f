-- The cohort's forms with their weekly metrics.
SELECT
    person.*,
    coalesce(km, 0) AS total_distance_km_week,
    coalesce(grams, 0) AS total_co2_g_week,
    coalesce(grams / 1000, 0) AS co2_kg_per_week,
    coalesce(grams / 1000 / 7, 0) AS co2_kg_per_day,
    coalesce(trip_count, 0) AS total_trips_week,
    coalesce(mean_km, 0) AS avg_trip_distance_km,
    coalesce(grams / km, 0) AS co2_g_per_km
FROM clean_individuals AS person
LEFT JOIN (
    SELECT id, sum(trip_distance_km) AS km, sum(trip_co2_g) AS grams, count(tripkey) AS trip_count,
        avg(trip_distance_km) AS mean_km
    FROM trip_emissions
    GROUP BY id
) USING (id)
