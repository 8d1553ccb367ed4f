-- Mean and total weekly CO2.
SELECT count(*) AS person_count, avg(co2_kg_per_week) AS avg_co2_kg_week,
    sum(co2_kg_per_week) AS total_co2_kg_population_week
FROM emission_profiles
