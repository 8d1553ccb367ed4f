-- Days declared without trips, with the undeclared travel that began on them.
SELECT declared.id, diary_date, count(start_ts) AS journeys, coalesce(sum(distance_km), 0) AS distance_km,
    coalesce(max(times), 0) AS fix_count,
    CASE WHEN journeys > 0 THEN 'contradicted' WHEN fix_count > 0 THEN 'confirmed' ELSE 'unobserved' END AS verdict
FROM (
    SELECT DISTINCT id, try_cast(date_o AS DATE) AS diary_date
    FROM trips
    WHERE id_trip_days = 'NoTrip' AND id IN (SELECT id FROM clean_individuals)
        AND regexp_full_match(date_o, '\d{4}-\d\d-\d\d') AND diary_date >= DATE '0001-01-01'
) AS declared
LEFT JOIN undeclared_trips AS found ON found.id = declared.id AND start_ts::DATE = diary_date
LEFT JOIN (
    SELECT id, local_ts::DATE AS logged_on, count(DISTINCT local_ts) AS times FROM valid_points GROUP BY ALL
) AS seen ON seen.id = declared.id AND logged_on = diary_date
GROUP BY declared.id, diary_date
