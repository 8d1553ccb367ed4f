-- Runs of moving points outside all trips.
WITH steps AS (
    SELECT *, row_number() OVER person AS point_no, lag(lat) OVER person AS prev_lat, lag(lon) OVER person AS prev_lon,
        coalesce(date_diff('second', lag(local_ts) OVER person, local_ts) > 300, true) AS opens
    FROM (
        SELECT DISTINCT id, local_ts, lat, lon
        FROM unmatched_points
        WHERE speed >= 2 AND id IN (SELECT id FROM clean_individuals)
    )
    WINDOW person AS (PARTITION BY id ORDER BY local_ts, lat, lon)
), runs AS (
    SELECT
        id, min(local_ts) AS start_ts, max(local_ts) AS end_ts, count(*) AS point_count,
        arg_min(lat, point_no) AS first_lat, arg_min(lon, point_no) AS first_lon,
        arg_max(lat, point_no) AS last_lat, arg_max(lon, point_no) AS last_lon,
        sum(if(opens, 0, 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)
        ))))) AS distance_km
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY point_no) AS run FROM steps)
    GROUP BY id, run
)
SELECT id, start_ts, end_ts, point_count, distance_km
FROM runs
WHERE point_count >= 5 AND 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(last_lat - first_lat) / 2), 2)
    + cos(radians(first_lat)) * cos(radians(last_lat)) * pow(sin(radians(last_lon - first_lon) / 2), 2)
))) >= 0.3
