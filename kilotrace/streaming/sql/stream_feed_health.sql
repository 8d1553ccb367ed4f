-- The feed per hour of receipt.
SELECT
    date_trunc('hour', received_at) AS hour_start, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    count(*) FILTER (outcome <> 'ok') AS rejected_rows, count(*) FILTER (delay_s > 86400) AS late_rows,
    max(delay_s) AS max_delay_s
FROM (
    SELECT *, if(outcome = 'ok', date_diff('second', local_ts, date_trunc('second', received_at)), NULL) AS delay_s
    FROM checked_points
)
GROUP BY ALL
