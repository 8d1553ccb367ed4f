-- The raw diary after the latest change to each trip.
SELECT *
FROM trips AS t
WHERE NOT EXISTS (
    SELECT 1
    FROM trip_corrections AS c
    WHERE c.id = t.id AND c.tripkey = t.tripkey AND change_kind IN ('delete', 'upsert')
)
UNION ALL
SELECT * EXCLUDE (change_id, edited_at, change_kind)
FROM trip_corrections
WHERE change_kind IN ('delete', 'upsert')
QUALIFY row_number() OVER (PARTITION BY id, tripkey ORDER BY edited_at DESC, change_id DESC) = 1
    AND change_kind = 'upsert'
