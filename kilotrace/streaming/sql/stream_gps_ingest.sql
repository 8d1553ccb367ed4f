-- Each valid point once.
SELECT DISTINCT * FROM valid_points
