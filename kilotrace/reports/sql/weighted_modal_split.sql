-- Weighted shares of the categories per purpose.
SELECT *, 100 * weighted_trips / sum(weighted_trips) OVER (PARTITION BY purpose_d) AS share_pct
FROM (
    SELECT purpose_d, main_mode_std, count(*) AS trip_count, sum(weight_day) AS weighted_trips
    FROM standardized_trips
    WHERE weight_day > 0
    GROUP BY ALL
)
