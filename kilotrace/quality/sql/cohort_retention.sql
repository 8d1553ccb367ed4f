-- The forms that the GPS cohort filter keeps and removes.
SELECT *, original_rows - kept_rows AS removed_rows, 100 * removed_rows / nullif(original_rows, 0) AS removed_pct
FROM (
    SELECT (SELECT count(*) FROM individuals) AS original_rows, count(*) AS kept_rows, count(DISTINCT id) AS cohort_ids
    FROM clean_individuals
)
