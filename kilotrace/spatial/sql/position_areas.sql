-- The area that contains each position on a track.
SELECT lat, lon, min(area_code) AS area_code
FROM (
    SELECT lat, lon, area_code
    FROM (SELECT DISTINCT lat, lon FROM matched_points WHERE tripkey IS NOT NULL)
    JOIN area_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
)
GROUP BY ALL
