-- Each person's CO2 under each scenario.
SELECT pair.scenario, pair.id, coalesce(sum(trip_co2_g), 0) / 1000 AS baseline_co2_kg,
    coalesce(sum(coalesce(trip_distance_km * g_per_km, trip_co2_g)), 0) / 1000 AS scenario_co2_kg
FROM (
    SELECT DISTINCT id, unnest((SELECT list(DISTINCT scenario) FROM factor_sets)) AS scenario FROM clean_individuals
) AS pair
LEFT JOIN trip_emissions AS e ON e.id = pair.id
LEFT JOIN factor_sets AS f ON f.scenario = pair.scenario AND f.category = e.main_mode_std
GROUP BY ALL
