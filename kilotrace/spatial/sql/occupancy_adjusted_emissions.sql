-- Car trips with the size of the party that shared rides connect them to.
WITH RECURSIVE car_trips AS (
    SELECT id, tripkey, co2_g, [id, tripkey] AS trip FROM trip_facts WHERE main_mode_std = 'Car' AND co2_g IS NOT NULL
), links AS (
    SELECT unnest([a.trip, b.trip]) AS one, unnest([b.trip, a.trip]) AS other
    FROM shared_rides
    JOIN car_trips AS a ON a.trip = [id_a, tripkey_a]
    JOIN car_trips AS b ON b.trip = [id_b, tripkey_b]
), reached AS (
    SELECT trip, trip AS fellow FROM car_trips
    UNION
    SELECT trip, other FROM reached JOIN links ON one = fellow
)
SELECT id, tripkey, min(fellow)[1] AS party_id, min(fellow)[2] AS party_tripkey, count(DISTINCT fellow[1]) AS occupants,
    co2_g, co2_g / occupants AS adjusted_co2_g
FROM car_trips
JOIN reached USING (trip)
GROUP BY id, tripkey, co2_g
