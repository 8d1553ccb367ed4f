-- The rows at every stage.
SELECT 'individuals' AS stage, count(*) AS row_count FROM individuals
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'gps_points', count(*) FROM gps_points
UNION ALL SELECT 'clean_individuals', count(*) FROM clean_individuals
UNION ALL SELECT 'clean_trips', count(*) FROM clean_trips
UNION ALL SELECT 'standardized_trips', count(*) FROM standardized_trips
UNION ALL SELECT 'classified_trips', count(*) FROM classified_trips
UNION ALL SELECT 'timed_trips', count(*) FROM timed_trips
UNION ALL SELECT 'valid_points', count(*) FROM valid_points
UNION ALL SELECT 'matched_points', count(*) FROM matched_points
UNION ALL SELECT 'trip_segments', count(*) FROM trip_segments
UNION ALL SELECT 'trip_emissions', count(*) FROM trip_emissions
UNION ALL SELECT 'emission_profiles', count(*) FROM emission_profiles
