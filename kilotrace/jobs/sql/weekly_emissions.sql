-- The whole run exports the profiles of its last stage.
SELECT * FROM emission_profiles
