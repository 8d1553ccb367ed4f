-- Weekly CO2 for every subset of four dimensions.
SELECT
    grouping(sex, age_decade, nb_car, navigo_sub)::INTEGER AS rolled_up, sex, age_decade, nb_car, navigo_sub,
    count(*) AS person_count, avg(co2_kg_per_week) AS avg_co2_kg_week,
    avg(total_distance_km_week) AS avg_distance_km_week
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_decade FROM emission_profiles)
GROUP BY CUBE (sex, age_decade, nb_car, navigo_sub)
HAVING count(*) > 0
