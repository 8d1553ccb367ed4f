-- The silences between the start, the fixes and the end of each trip.
WITH fix_times AS (
    SELECT DISTINCT t.id, t.tripkey, p.local_ts
    FROM trip_facts AS t
    JOIN valid_points AS p ON p.id = t.id AND p.local_ts BETWEEN t.start_ts AND t.end_ts
), silences AS (
    SELECT id, tripkey,
        date_diff('second', lag(local_ts) OVER (PARTITION BY id, tripkey ORDER BY local_ts), local_ts) AS s
    FROM (SELECT * FROM fix_times UNION ALL SELECT id, tripkey, unnest([start_ts, end_ts]) FROM trip_facts)
)
SELECT
    id, tripkey, date_diff('second', start_ts, end_ts) AS declared_s, count(*) - 2 AS fix_count,
    max(s) AS longest_silence_s,
    if(count(*) = 2, 0, 100 * sum(if(s <= 60, s, 0)) / date_diff('second', start_ts, end_ts)) AS covered_pct
FROM trip_facts
JOIN silences USING (id, tripkey)
WHERE start_ts < end_ts
GROUP BY id, tripkey, start_ts, end_ts
