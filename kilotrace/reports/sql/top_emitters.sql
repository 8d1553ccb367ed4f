-- The ten highest emitters.
SELECT
    row_number() OVER (ORDER BY co2_kg_per_week DESC, id, age NULLS LAST, sex NULLS LAST, nb_car)::INTEGER AS place,
    id, age, sex, nb_car, co2_kg_per_week
FROM emission_profiles
QUALIFY place <= 10
