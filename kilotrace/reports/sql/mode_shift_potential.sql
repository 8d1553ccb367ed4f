-- The cleanest category that several people use on each car journey and that is at most half as slow again.
WITH ways AS (
    SELECT area_o, area_d, main_mode_std AS category, count(*) AS trip_count, count(DISTINCT id) AS people,
        median(date_diff('second', start_ts, end_ts)) / 60 AS median_minutes,
        sum(distance_km) AS km, sum(co2_g) / sum(distance_km) AS g_per_km
    FROM trip_facts
    WHERE distance_km IS NOT NULL AND start_ts < end_ts AND area_o <> area_d AND main_mode_std IS NOT NULL
        AND area_o IN (SELECT area_code FROM areas) AND area_d IN (SELECT area_code FROM areas)
        AND distance_km * 3600 <= date_diff('second', start_ts, end_ts) * CASE main_mode
            WHEN 'BIKE' THEN 30 WHEN 'BUS' THEN 80 WHEN 'ELECT_BIKE' THEN 35 WHEN 'ELECT_SCOOTER' THEN 30
            WHEN 'TRAMWAY' THEN 60 WHEN 'WALKING' THEN 8 ELSE 200 END
    GROUP BY ALL
)
SELECT
    car.area_o, car.area_d,
    car.trip_count AS car_trips, car.median_minutes AS car_minutes, car.km * car.g_per_km / 1000 AS car_co2_kg,
    other.category AS alternative, other.trip_count AS alternative_trips, other.people AS alternative_people,
    other.median_minutes AS alternative_minutes,
    coalesce(car.km * (car.g_per_km - other.g_per_km) / 1000, 0) AS avoidable_co2_kg
FROM ways AS car
LEFT JOIN ways AS other ON other.area_o = car.area_o AND other.area_d = car.area_d
    AND other.people >= 2 AND other.g_per_km < car.g_per_km AND other.median_minutes <= 1.5 * car.median_minutes
WHERE car.category = 'Car'
QUALIFY row_number() OVER (PARTITION BY car.area_o, car.area_d ORDER BY other.g_per_km, other.category) = 1
