-- Every text column of the three raw inputs; a weightless row keeps the columns of an empty table.
SELECT
    table_name, column_name,
    sum(weight)::BIGINT AS row_count,
    sum(weight)::BIGINT - count(content) AS null_count,
    count(*) FILTER (content LIKE ' %' OR content LIKE '% ') AS padded_count,
    count(DISTINCT content) AS distinct_count,
    max(length(content))::INTEGER AS max_length
FROM (
    SELECT 'individuals' AS table_name, *
    FROM (SELECT *, 1 AS weight FROM individuals UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'trips' AS table_name, *
    FROM (SELECT *, 1 AS weight FROM trips UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'gps_points' AS table_name, *
    FROM (SELECT * EXCLUDE (received_at), 1 AS weight FROM gps_points UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
)
GROUP BY ALL
