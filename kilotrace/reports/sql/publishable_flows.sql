-- Each trip in the finest pair of places that at least three people share; a small rest takes in the smallest row.
WITH by_area AS (
    SELECT t.*, o.district AS district_o, d.district AS district_d,
        district_o IS NOT NULL AND district_d IS NOT NULL AS inside,
        inside AND count(DISTINCT id) OVER (PARTITION BY area_o, area_d) >= 3 AS area_safe
    FROM trip_facts AS t
    LEFT JOIN areas AS o ON o.area_code = area_o
    LEFT JOIN areas AS d ON d.area_code = area_d
), placed AS (
    SELECT *, CASE
        WHEN area_safe THEN ['area', area_o, area_d]
        WHEN inside AND count(DISTINCT id) OVER (PARTITION BY district_o, district_d, area_safe) >= 3
            THEN ['district', district_o, district_d]
        ELSE ['rest', NULL, NULL]
    END AS flow
    FROM by_area
), sized AS (
    SELECT flow, count(*) AS size, count(DISTINCT id) >= 3 AS safe FROM placed GROUP BY flow
), folded AS (
    SELECT * REPLACE (CASE
        WHEN flow = (SELECT flow FROM sized WHERE safe ORDER BY size, flow LIMIT 1)
            AND EXISTS (FROM sized WHERE NOT safe) THEN ['rest', NULL, NULL]
        ELSE flow
    END AS flow)
    FROM placed
)
SELECT flow[1] AS level, flow[2] AS origin, flow[3] AS destination, count(DISTINCT id) AS people,
    count(*) AS trip_count, coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(co2_g), 0) AS co2_g
FROM folded
GROUP BY flow
HAVING people >= 3
