-- The nearest trip within five minutes of each unmatched time.
SELECT p.id, p.local_ts, t.tripkey,
    date_diff('second', if(p.local_ts < start_ts, start_ts, end_ts), p.local_ts) AS offset_s
FROM (SELECT DISTINCT id, local_ts FROM unmatched_points) AS p
LEFT JOIN (SELECT * FROM timed_trips WHERE tripkey IS NOT NULL AND start_ts <= end_ts) AS t
    ON t.id = p.id AND p.local_ts BETWEEN start_ts - INTERVAL 300 SECONDS AND end_ts + INTERVAL 300 SECONDS
QUALIFY row_number() OVER (PARTITION BY p.id, p.local_ts ORDER BY abs(offset_s), offset_s DESC, t.tripkey) = 1
