-- The valid points that no trip contains.
SELECT *
FROM valid_points AS p
WHERE NOT EXISTS (SELECT 1 FROM timed_trips AS t WHERE t.id = p.id AND p.local_ts BETWEEN t.start_ts AND t.end_ts)
