-- Each valid point with every trip row around it.
SELECT p.id, t.tripkey, p.local_ts, p.lat, p.lon, p.speed, p.valid, t.trip_complexity, t.main_mode_std
FROM valid_points AS p
LEFT JOIN timed_trips AS t ON p.id = t.id AND p.local_ts BETWEEN t.start_ts AND t.end_ts
