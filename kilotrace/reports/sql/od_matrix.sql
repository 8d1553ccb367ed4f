-- Trips per declared origin and destination.
SELECT
    area_o, area_d, count(*) AS trip_count, count(distance_km) AS measured_trips,
    coalesce(sum(weight_day) FILTER (weight_day > 0), 0) AS weighted_trips,
    coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(co2_g), 0) AS co2_g,
    first(main_mode ORDER BY mode_count DESC, main_mode) AS leading_mode
FROM (SELECT *, count(*) OVER (PARTITION BY area_o, area_d, main_mode) AS mode_count FROM trip_facts)
GROUP BY area_o, area_d
