-- Multi-modal trips at their least and greatest factor.
WITH declared AS (
    SELECT
        *,
        CASE category
            WHEN 'Car' THEN 194 WHEN 'Coach' THEN 127 WHEN 'Minibus' THEN 715 WHEN 'Motorcycle' THEN 118
            WHEN 'Plane contrail' THEN 285 WHEN 'Train' THEN 61 ELSE 0
        END::DOUBLE AS g_per_km
    FROM (
        SELECT DISTINCT id, tripkey,
            unnest([main_mode_std, mode_1_std, mode_2_std, mode_3_std, mode_4_std, mode_5_std]) AS category
        FROM timed_trips
    )
    WHERE category IS NOT NULL
)
SELECT id, tripkey, list(category ORDER BY category) AS categories, distance_km, co2_g,
    distance_km * min(g_per_km) AS low_co2_g, distance_km * max(g_per_km) AS high_co2_g
FROM trip_facts
JOIN declared USING (id, tripkey)
WHERE trip_complexity = 'Multi' AND distance_km IS NOT NULL
GROUP BY id, tripkey, distance_km, co2_g
