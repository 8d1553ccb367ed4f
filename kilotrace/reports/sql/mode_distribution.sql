-- Trips per mode column and raw code.
SELECT *, count(*) AS trip_count
FROM (
    SELECT
        unnest(['main_mode', 'mode_1', 'mode_2', 'mode_3', 'mode_4', 'mode_5']) AS mode_column,
        unnest([main_mode, mode_1, mode_2, mode_3, mode_4, mode_5]) AS raw_mode,
        unnest([main_mode_std, mode_1_std, mode_2_std, mode_3_std, mode_4_std, mode_5_std]) AS category
    FROM standardized_trips
)
WHERE raw_mode IS NOT NULL
GROUP BY ALL
