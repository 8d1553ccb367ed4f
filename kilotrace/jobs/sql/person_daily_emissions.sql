-- Distance and CO2 per person and date, with a trailing seven-day total.
SELECT *, sum(co2_g) OVER (PARTITION BY id ORDER BY travel_date RANGE INTERVAL 6 DAYS PRECEDING) AS co2_g_7_days
FROM (
    SELECT id, local_ts::DATE AS travel_date, count(DISTINCT tripkey) AS trip_count,
        sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
    FROM trip_segments
    GROUP BY ALL
)
