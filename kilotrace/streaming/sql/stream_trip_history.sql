-- Every change as a version of its trip.
SELECT
    change_id,
    row_number() OVER trip::INTEGER AS version_no,
    edited_at AS valid_from,
    lead(edited_at) OVER trip AS valid_to,
    valid_to IS NULL AND change_kind = 'upsert' AS is_live,
    * EXCLUDE (change_id, edited_at)
FROM (SELECT DISTINCT * FROM trip_corrections WHERE change_kind IN ('delete', 'upsert'))
WINDOW trip AS (PARTITION BY id, tripkey ORDER BY edited_at, change_id)
