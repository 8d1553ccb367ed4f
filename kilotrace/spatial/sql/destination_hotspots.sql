-- Busy arrival cells with the contiguous zone that each is part of.
WITH RECURSIVE busy AS (
    SELECT floor(last_lat * 200)::INTEGER AS cell_y, floor(last_lon * 200)::INTEGER AS cell_x,
        count(*) AS arrivals, count(DISTINCT id) AS people
    FROM trip_tracks
    GROUP BY ALL
    HAVING people >= 3
), reached AS (
    SELECT *, cell_y AS y, cell_x AS x, arrivals AS there FROM busy
    UNION
    SELECT r.cell_y, r.cell_x, r.arrivals, r.people, b.cell_y, b.cell_x, b.arrivals
    FROM reached AS r
    JOIN busy AS b ON b.cell_y BETWEEN r.y - 1 AND r.y + 1 AND b.cell_x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_y, cell_x, arrivals, people, min([y, x])[1] AS hotspot_y, min([y, x])[2] AS hotspot_x,
    count(*) AS hotspot_cells, sum(there)::BIGINT AS hotspot_arrivals
FROM reached
GROUP BY cell_y, cell_x, arrivals, people
