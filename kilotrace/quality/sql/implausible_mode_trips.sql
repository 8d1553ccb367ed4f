-- Trips far outside the quartiles of their mode's speeds.
WITH speeds AS (
    SELECT id, tripkey, main_mode, distance_km / (date_diff('second', start_ts, end_ts) / 3600) AS speed_kmh
    FROM trip_facts
    WHERE distance_km IS NOT NULL AND start_ts < end_ts
), quartiles AS (
    SELECT main_mode, sorted[(len(sorted) + 3) // 4] AS q1_kmh, sorted[(3 * len(sorted) + 3) // 4] AS q3_kmh
    FROM (SELECT main_mode, list(speed_kmh ORDER BY speed_kmh) AS sorted FROM speeds GROUP BY ALL)
)
SELECT *, CASE
    WHEN speed_kmh > q3_kmh + 3 * (q3_kmh - q1_kmh) THEN 'too_fast'
    WHEN speed_kmh < q1_kmh / 4 THEN 'too_slow'
END AS verdict
FROM speeds
JOIN quartiles USING (main_mode)
WHERE verdict IS NOT NULL
