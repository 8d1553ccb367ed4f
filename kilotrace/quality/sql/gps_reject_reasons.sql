-- Each file's rows by outcome.
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY file_name) AS file_pct
FROM (SELECT file_name, outcome, count(*) AS row_count FROM checked_points GROUP BY ALL)
