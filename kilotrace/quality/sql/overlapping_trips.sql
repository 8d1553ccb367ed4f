-- Pairs of one person's trips that share an instant.
SELECT
    *,
    date_diff('second', overlap_start, overlap_end) AS overlap_s,
    (SELECT count(*) FROM valid_points WHERE id = pair.id AND local_ts BETWEEN overlap_start AND overlap_end)
        AS shared_points
FROM (
    SELECT a.id, a.tripkey AS tripkey_a, b.tripkey AS tripkey_b,
        greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
    FROM trip_facts AS a
    JOIN trip_facts AS b ON a.id = b.id AND a.tripkey < b.tripkey
) AS pair
WHERE overlap_start <= overlap_end
