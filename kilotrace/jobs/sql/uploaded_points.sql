-- The valid points in whole logger files.
SELECT upload_id, id, local_ts, lat, lon, speed_kmh AS speed, valid FROM checked_uploads WHERE outcome = 'ok'
