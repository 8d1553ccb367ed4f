-- The typed forms of the GPS cohort.
SELECT * FROM typed_individuals WHERE id IS NOT NULL AND lower(gps_record) = 'true'
