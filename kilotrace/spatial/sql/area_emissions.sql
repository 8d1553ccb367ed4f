-- Segments per area and category.
SELECT area_code, main_mode_std,
    count(*) AS segment_count, count(DISTINCT id) AS people, sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
FROM trip_segments
LEFT JOIN position_areas USING (lat, lon)
GROUP BY ALL
