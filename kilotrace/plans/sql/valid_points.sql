-- The GPS rows that pass every rule.
SELECT id, local_ts, lat, lon, speed_kmh AS speed, valid FROM checked_points WHERE outcome = 'ok'
