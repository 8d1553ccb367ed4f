-- Mean weekly CO2 by car ownership.
SELECT nb_car, avg(co2_kg_per_week) AS avg_co2_kg_week, count(*) AS person_count FROM emission_profiles GROUP BY ALL
