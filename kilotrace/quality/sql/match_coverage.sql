-- The share of matched rows with a trip key.
SELECT count(*) AS total_rows, count(tripkey) AS assigned_rows,
    100 * count(tripkey) / nullif(count(*), 0) AS assigned_pct
FROM matched_points
