-- Classified trips whose start and end can be read.
SELECT
    *,
    CASE WHEN regexp_full_match(date_o || ' ' || time_o, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND NOT starts_with(date_o || ' ' || time_o, '0000')
        THEN try_cast(date_o || ' ' || time_o AS TIMESTAMP) END AS start_ts,
    CASE WHEN regexp_full_match(date_d || ' ' || time_d, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND NOT starts_with(date_d || ' ' || time_d, '0000')
        THEN try_cast(date_d || ' ' || time_d AS TIMESTAMP) END AS end_ts
FROM classified_trips
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
