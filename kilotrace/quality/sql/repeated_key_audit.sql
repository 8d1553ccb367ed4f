-- Ids and trip keys that occur on several rows.
SELECT 'individuals' AS table_name, id AS key_value, count(*) AS row_count, count(DISTINCT form) AS distinct_rows,
    count(DISTINCT id) AS people
FROM individuals AS form
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
UNION ALL
SELECT 'trips', tripkey, count(*), count(DISTINCT entry), count(DISTINCT id)
FROM trips AS entry
WHERE tripkey IS NOT NULL
GROUP BY tripkey
HAVING count(*) > 1
