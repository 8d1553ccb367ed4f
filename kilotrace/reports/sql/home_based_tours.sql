-- Trips chained into tours that end at home.
SELECT
    id, tour_no, arg_min(start_ts, trip_no) AS start_ts, arg_max(end_ts, trip_no) AS end_ts, count(*) AS trip_count,
    list(coalesce(purpose_d, 'UNKNOWN') ORDER BY trip_no) AS purposes, purposes[-1] = 'HOME' AS ends_home,
    coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(co2_g), 0) AS co2_g
FROM (
    SELECT *, count(*) OVER earlier AS trip_no,
        (1 + count(if(purpose_d = 'HOME', 1, NULL)) OVER earlier)::INTEGER AS tour_no
    FROM trip_facts
    WINDOW earlier AS (
        PARTITION BY id ORDER BY start_ts, end_ts, tripkey ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY id, tour_no
