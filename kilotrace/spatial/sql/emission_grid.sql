-- Segments per grid cell at three zoom levels.
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::INTEGER AS cell_y, floor(lon * cells_per_degree)::INTEGER AS cell_x,
    count(*) AS segment_count, count(DISTINCT id) AS people, sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM trip_segments)
GROUP BY ALL
