-- Each person's track ends, grouped by chains of short links.
WITH RECURSIVE links AS (
    SELECT a.id, a.tripkey AS one, b.tripkey AS other
    FROM trip_tracks AS a
    JOIN trip_tracks AS b ON a.id = b.id
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.last_lat - a.last_lat) / 2), 2)
        + cos(radians(a.last_lat)) * cos(radians(b.last_lat)) * pow(sin(radians(b.last_lon - a.last_lon) / 2), 2)
    ))) <= 0.15
), reached AS (
    SELECT id, tripkey, tripkey AS fellow FROM trip_tracks
    UNION
    SELECT reached.id, tripkey, other FROM reached JOIN links ON links.id = reached.id AND one = fellow
)
SELECT id, place_key, count(*) AS visit_count, count(DISTINCT last_ts::DATE) AS visit_days,
    avg(last_lat) AS lat, avg(last_lon) AS lon, coalesce(sum(co2_g), 0) AS co2_g
FROM (SELECT id, tripkey, min(fellow) AS place_key FROM reached GROUP BY ALL)
JOIN trip_tracks USING (id, tripkey)
JOIN trip_facts USING (id, tripkey)
GROUP BY id, place_key
