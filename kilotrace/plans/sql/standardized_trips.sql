-- Clean trips with the category of each mode.
SELECT
    * EXCLUDE (categories),
    categories[1] AS main_mode_std,
    categories[2] AS mode_1_std,
    categories[3] AS mode_2_std,
    categories[4] AS mode_3_std,
    categories[5] AS mode_4_std,
    categories[6] AS mode_5_std
FROM (
    SELECT *, [
        CASE
            WHEN code IN ('LIGHT_COMM_VEHICLE', 'PRIV_CAR_DRIVER', 'PRIV_CAR_PASSENGER', 'TAXI') THEN 'Car'
            WHEN code IN ('BUS', 'TRAMWAY') THEN 'Coach'
            WHEN code = 'ON_DEMAND' THEN 'Minibus'
            WHEN code = 'TWO_WHEELER' THEN 'Motorcycle'
            WHEN code = 'PLANE' THEN 'Plane contrail'
            WHEN code IN ('SUBWAY', 'TRAIN', 'TRAIN_EXPRESS') THEN 'Train'
            WHEN code IN ('BIKE', 'ELECT_BIKE', 'ELECT_SCOOTER', 'WALKING') THEN 'Zero emission'
        END
        FOR code IN [main_mode, mode_1, mode_2, mode_3, mode_4, mode_5]
    ] AS categories
    FROM clean_trips
)
