-- The moves between cells that make up at least a thousandth of all.
SELECT *, sum(passages) OVER ()::BIGINT AS total_passages
FROM (
    SELECT floor(prev_lat * 100)::INTEGER AS from_y, floor(prev_lon * 100)::INTEGER AS from_x,
        floor(lat * 100)::INTEGER AS to_y, floor(lon * 100)::INTEGER AS to_x, count(*) AS passages
    FROM trip_segments
    WHERE from_y <> to_y OR from_x <> to_x
    GROUP BY ALL
)
QUALIFY 1000 * passages >= total_passages
