-- The batch metrics of everyone with a measured trip.
SELECT DISTINCT id, total_distance_km_week, total_co2_g_week, co2_kg_per_week, co2_kg_per_day, total_trips_week,
    avg_trip_distance_km, co2_g_per_km
FROM emission_profiles
WHERE total_trips_week > 0
