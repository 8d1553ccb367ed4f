-- The distinct points of each trip in order, each with the point before it.
SELECT *, row_number() OVER track AS point_no, count(*) OVER (PARTITION BY id, tripkey) AS track_size,
    lag(local_ts) OVER track AS prev_ts, lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
FROM (SELECT DISTINCT id, tripkey, local_ts, lat, lon FROM matched_points WHERE tripkey IS NOT NULL)
WINDOW track AS (PARTITION BY id, tripkey ORDER BY local_ts, lat, lon)
