-- Each trip's distance split into kept segments, jumps and gaps.
SELECT
    id, tripkey,
    coalesce(sum(distance_km) FILTER (kind = 'kept'), 0) AS kept_km,
    coalesce(sum(distance_km) FILTER (kind = 'jump'), 0) AS jump_km,
    coalesce(sum(distance_km) FILTER (kind = 'gap'), 0) AS gap_km,
    coalesce(sum(co2_g) FILTER (kind = 'kept'), 0) AS kept_co2_g,
    coalesce(sum(co2_g) FILTER (kind <> 'kept'), 0) AS removed_co2_g,
    count(*) FILTER (kind <> 'kept') AS removed_segments
FROM (
    SELECT *, date_diff('second', prev_ts, local_ts) AS s, CASE
        WHEN s = 0 THEN 'jump'
        WHEN distance_km * 3600 / s > if(main_mode_std = 'Plane contrail', 1200, 200) THEN 'jump'
        WHEN s > 300 THEN 'gap'
        ELSE 'kept'
    END AS kind
    FROM trip_segments
)
GROUP BY ALL
