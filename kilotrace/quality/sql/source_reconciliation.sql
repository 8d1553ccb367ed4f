-- Each id's rows in every input, and where it drops out.
SELECT *, CASE
    WHEN person_rows = 0 THEN 'not_surveyed'
    WHEN id NOT IN (SELECT id FROM clean_individuals) THEN 'not_in_cohort'
    WHEN timed_trip_rows = 0 THEN 'no_trips'
    WHEN point_rows = 0 THEN 'no_points'
    WHEN assigned_rows = 0 THEN 'no_match'
    ELSE 'ok'
END AS status
FROM (
    SELECT
        id,
        (SELECT count(*) FROM individuals WHERE id = seen.id) AS person_rows,
        (SELECT count(*) FROM trips WHERE id = seen.id) AS trip_rows,
        (SELECT count(*) FROM valid_points WHERE id = seen.id) AS point_rows,
        (SELECT count(*) FROM timed_trips WHERE id = seen.id) AS timed_trip_rows,
        (SELECT count(tripkey) FROM matched_points WHERE id = seen.id) AS assigned_rows
    FROM (SELECT id FROM individuals UNION SELECT id FROM trips UNION SELECT id FROM valid_points) AS seen
    WHERE id IS NOT NULL
)
