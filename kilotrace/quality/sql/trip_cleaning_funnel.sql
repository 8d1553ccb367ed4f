-- The diary rows left after each cleaning step.
SELECT
    *,
    coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed,
    100 * rows_left / nullif(max(rows_left) OVER (), 0) AS retained_pct
FROM (
    SELECT 0 AS step_no, 'raw' AS step_name, count(*) AS rows_left FROM trips
    UNION ALL
    SELECT 1, 'placeholder', count(*) FROM trips WHERE id_trip_days NOT IN ('NoTraces', 'NoTrip')
    UNION ALL
    SELECT 2, 'mode', count(main_mode) FROM trips WHERE id_trip_days NOT IN ('NoTraces', 'NoTrip')
    UNION ALL
    SELECT 3, 'times', count(main_mode || time_o || time_d) FROM trips WHERE id_trip_days NOT IN ('NoTraces', 'NoTrip')
    UNION ALL
    SELECT 4, 'cohort', count(*) FROM clean_trips
)
