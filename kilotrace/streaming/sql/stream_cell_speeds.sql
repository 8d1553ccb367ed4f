-- Speeds of timely points per quarter hour and cell.
SELECT
    time_bucket(INTERVAL 15 MINUTES, local_ts) AS window_start,
    floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
    count(*) AS point_count, count(*) FILTER (speed_kmh = 0) AS stopped_count,
    avg(speed_kmh) AS avg_speed, max(speed_kmh) AS max_speed
FROM checked_points
WHERE outcome = 'ok' AND received_at BETWEEN local_ts AND local_ts + INTERVAL 24 HOURS
GROUP BY ALL
