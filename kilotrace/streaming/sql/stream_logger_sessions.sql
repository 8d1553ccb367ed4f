-- Spans of recording without a silence above ten minutes.
SELECT id, min(local_ts) AS start_ts, max(local_ts) AS end_ts, count(*) AS point_count, max(speed) AS max_speed
FROM (
    SELECT *, count(if(gap_s > 600, 1, NULL)) OVER (PARTITION BY id ORDER BY local_ts) AS session_no
    FROM (
        SELECT *, date_diff('second', lag(local_ts) OVER (PARTITION BY id ORDER BY local_ts), local_ts) AS gap_s
        FROM valid_points
    )
)
GROUP BY id, session_no
