-- Every form with its numbers read and its defaults filled.
SELECT * REPLACE (
    try_cast(trunc(age) AS INTEGER) AS age,
    coalesce(try_cast(trunc(nb_car) AS INTEGER), 0) AS nb_car,
    try_cast(trunc(nbpers_house) AS INTEGER) AS nbpers_house,
    coalesce(driving_licence, 'Unknown') AS driving_licence,
    coalesce(navigo_sub, 'No') AS navigo_sub
)
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(age, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(age AS DOUBLE)) THEN try_cast(age AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(nb_car, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(nb_car AS DOUBLE)) THEN try_cast(nb_car AS DOUBLE) END AS nb_car,
        CASE WHEN regexp_full_match(nbpers_house, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(nbpers_house AS DOUBLE)) THEN try_cast(nbpers_house AS DOUBLE) END AS nbpers_house,
        CASE WHEN regexp_full_match(weight_indiv, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(weight_indiv AS DOUBLE)) THEN try_cast(weight_indiv AS DOUBLE) END AS weight_indiv
    )
    FROM individuals
)
