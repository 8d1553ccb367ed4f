-- The columns of the matched points with their null counts.
SELECT
    unnest(['id', 'tripkey', 'local_ts', 'lat', 'lon', 'speed', 'valid', 'trip_complexity', 'main_mode_std'])
        AS column_name,
    unnest(range(1, 10))::INTEGER AS column_position,
    unnest(['string', 'string', 'timestamp_ntz', 'double', 'double', 'double', 'string', 'string', 'string'])
        AS data_type,
    row_count - unnest(filled) AS null_count,
    row_count,
    9 AS column_count
FROM (
    SELECT count(*) AS row_count, [
        count(id), count(tripkey), count(local_ts), count(lat), count(lon), count(speed),
        count(valid), count(trip_complexity), count(main_mode_std)
    ] AS filled
    FROM matched_points
)
