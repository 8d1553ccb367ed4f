WITH dated AS (
    SELECT id, tripkey,
        if(tripkey IS NULL, local_ts, max(local_ts) OVER (PARTITION BY id, tripkey)) < TIMESTAMP '2025-01-01' AS expired
    FROM matched_points
), counted AS (
    SELECT id, count(*) FILTER (expired) AS deleted_rows, count(*) FILTER (NOT expired) AS kept_rows
    FROM dated GROUP BY id
), charged AS (
    SELECT id, count(DISTINCT tripkey) FILTER (expired) AS archived_trips,
        sum(trip_co2_g) FILTER (expired) AS archived_co2_g, sum(trip_co2_g) FILTER (NOT expired) AS live_co2_g
    FROM trip_emissions JOIN (SELECT DISTINCT * FROM dated) USING (id, tripkey) GROUP BY id
)
SELECT id, deleted_rows, kept_rows, coalesce(archived_trips, 0) AS archived_trips,
    coalesce(archived_co2_g, 0) AS archived_co2_g, coalesce(live_co2_g, 0) AS live_co2_g
FROM counted LEFT JOIN charged USING (id)
