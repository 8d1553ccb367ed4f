-- The spread of each person's travelled positions around their centre.
SELECT id, count(*) AS point_count, centre_lat, centre_lon, sqrt(avg(km * km)) AS radius_km, max(km) AS farthest_km
FROM (
    SELECT
        *,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat - centre_lat) / 2), 2)
            + cos(radians(centre_lat)) * cos(radians(lat)) * pow(sin(radians(lon - centre_lon) / 2), 2)
        ))) AS km
    FROM (
        SELECT *, avg(lat) OVER (PARTITION BY id) AS centre_lat, avg(lon) OVER (PARTITION BY id) AS centre_lon
        FROM (SELECT DISTINCT id, local_ts, lat, lon FROM matched_points WHERE tripkey IS NOT NULL)
    )
)
GROUP BY id, centre_lat, centre_lon
