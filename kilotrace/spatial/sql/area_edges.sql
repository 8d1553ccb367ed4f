-- The edges of every usable ring.
SELECT area_code, one.lat AS y1, one.lon AS x1, other.lat AS y2, other.lon AS x2
FROM (
    SELECT area_code, unnest(boundary) AS one, unnest(boundary[2:] || boundary[:1]) AS other
    FROM areas
    WHERE len(boundary) >= 3 AND list_bool_and([c.lat IS NOT NULL AND c.lon IS NOT NULL FOR c IN boundary])
)
