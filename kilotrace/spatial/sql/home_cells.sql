-- The cell in which each logger spends the most nights.
WITH sightings AS (
    SELECT id, floor(lat * 500)::INTEGER AS cell_y, floor(lon * 500)::INTEGER AS cell_x,
        (local_ts - INTERVAL 6 HOURS)::DATE AS night
    FROM (SELECT DISTINCT id, local_ts, lat, lon FROM valid_points)
    WHERE hour(local_ts) NOT BETWEEN 6 AND 21
)
SELECT *
FROM (SELECT id, cell_y, cell_x, count(DISTINCT night) AS nights, count(*) AS point_count FROM sightings GROUP BY ALL)
JOIN (SELECT id, count(DISTINCT night) AS observed_nights FROM sightings GROUP BY ALL) USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY nights DESC, point_count DESC, cell_y, cell_x) = 1
