-- Pairs of tracks with close ends.
SELECT
    a.id AS id_a, a.tripkey AS tripkey_a, b.id AS id_b, b.tripkey AS tripkey_b,
    abs(date_diff('second', a.first_ts, b.first_ts)) AS start_gap_s,
    abs(date_diff('second', a.last_ts, b.last_ts)) AS end_gap_s,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.first_lat - a.first_lat) / 2), 2)
        + cos(radians(a.first_lat)) * cos(radians(b.first_lat)) * pow(sin(radians(b.first_lon - a.first_lon) / 2), 2)
    ))) AS start_gap_km,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.last_lat - a.last_lat) / 2), 2)
        + cos(radians(a.last_lat)) * cos(radians(b.last_lat)) * pow(sin(radians(b.last_lon - a.last_lon) / 2), 2)
    ))) AS end_gap_km
FROM trip_tracks AS a
JOIN trip_tracks AS b ON b.first_ts BETWEEN a.first_ts - INTERVAL 300 SECONDS AND a.first_ts + INTERVAL 300 SECONDS
WHERE a.id < b.id AND a.direct_km >= 0.5 AND b.direct_km >= 0.5
    AND end_gap_s <= 300 AND start_gap_km <= 0.3 AND end_gap_km <= 0.3
