-- The ten most frequent main modes.
SELECT row_number() OVER (ORDER BY trip_count DESC, main_mode)::INTEGER AS place, *
FROM (SELECT main_mode, count(*) AS trip_count FROM clean_trips GROUP BY ALL)
QUALIFY place <= 10
