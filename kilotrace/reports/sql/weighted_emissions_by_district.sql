-- Weighted CO2 per home district.
SELECT
    district, count(*) AS person_count, sum(weight_indiv) AS population,
    sum(weight_indiv * co2_kg_per_week) AS total_co2_kg_week,
    total_co2_kg_week / population AS avg_co2_kg_week,
    population * population / sum(weight_indiv * weight_indiv) AS effective_sample
FROM emission_profiles
LEFT JOIN areas ON area_code = home_area
WHERE weight_indiv > 0
GROUP BY district
