-- The groups and kilograms of five reports.
SELECT 'emissions_by_mode' AS analysis, main_mode_std AS group_a, trip_complexity AS group_b, co2_kg
FROM emissions_by_mode
UNION ALL SELECT 'od_matrix', area_o, area_d, co2_g / 1000 FROM od_matrix
UNION ALL SELECT 'area_emissions', area_code, main_mode_std, co2_g / 1000 FROM area_emissions
UNION ALL SELECT 'home_based_tours', id, tour_no::VARCHAR, co2_g / 1000 FROM home_based_tours
UNION ALL SELECT 'weighted_emissions_by_district', district, NULL, total_co2_kg_week FROM weighted_emissions_by_district
