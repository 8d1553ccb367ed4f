-- Trips labelled by the number of distinct categories among their legs.
SELECT
    *,
    if(list_unique([mode_1_std, mode_2_std, mode_3_std, mode_4_std, mode_5_std]) > 1, 'Multi', 'Single')
        AS trip_complexity
FROM standardized_trips
