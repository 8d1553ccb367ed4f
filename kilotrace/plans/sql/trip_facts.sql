-- One row per trip with diary values and measured totals.
SELECT id, tripkey, start_ts, end_ts, main_mode, main_mode_std, trip_complexity, area_o, area_d, purpose_d, weight_day,
    distance_km, co2_g
FROM timed_trips
LEFT JOIN (
    SELECT id, tripkey, sum(trip_distance_km) AS distance_km, sum(trip_co2_g) AS co2_g FROM trip_emissions GROUP BY ALL
) USING (id, tripkey)
WHERE tripkey IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, tripkey
    ORDER BY start_ts, end_ts, main_mode, trip_complexity,
        area_o NULLS LAST, area_d NULLS LAST, purpose_d NULLS LAST, weight_day NULLS LAST
) = 1
