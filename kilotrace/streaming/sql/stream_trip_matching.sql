-- The streamed matches are those of the batch run.
SELECT * FROM matched_points
