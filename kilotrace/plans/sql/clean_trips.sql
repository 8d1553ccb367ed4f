-- The complete trips of the GPS cohort.
SELECT * REPLACE (
    trim(time_o, ' ') AS time_o,
    trim(time_d, ' ') AS time_d,
    coalesce(try_cast(trunc(
        CASE WHEN regexp_full_match(duration, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(duration AS DOUBLE)) THEN try_cast(duration AS DOUBLE) END
    ) AS INTEGER), 0) AS duration,
    CASE WHEN regexp_full_match(weight_day, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(weight_day AS DOUBLE)) THEN try_cast(weight_day AS DOUBLE) END AS weight_day
)
FROM trips
WHERE id_trip_days NOT IN ('NoTraces', 'NoTrip')
    AND main_mode IS NOT NULL AND time_o IS NOT NULL AND time_d IS NOT NULL
    AND id IN (SELECT id FROM clean_individuals)
