-- The lines of each upload that have as many fields as its header, as raw GPS rows.
SELECT
    upload_id, file_name, received_at,
    nullif(fields[list_position(header, 'LOCAL DATETIME')], '') AS local_datetime,
    nullif(fields[list_position(header, 'LATITUDE')], '') AS latitude,
    nullif(fields[list_position(header, 'LONGITUDE')], '') AS longitude,
    nullif(fields[list_position(header, 'SPEED')], '') AS speed,
    nullif(fields[list_position(header, 'VALID')], '') AS valid
FROM (
    SELECT upload_id, file_name, received_at, string_split(lines[1], ',') AS header,
        string_split(unnest(lines[2:]), ',') AS fields
    FROM (SELECT *, string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM gps_uploads)
)
WHERE len(fields) = len(header)
