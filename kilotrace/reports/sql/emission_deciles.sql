-- Decile shares and the Gini coefficient.
WITH ranked AS (
    SELECT co2_kg_per_week AS kg, row_number() OVER (ORDER BY co2_kg_per_week) AS r, count(*) OVER () AS n,
        nullif(sum(co2_kg_per_week) OVER (), 0) AS overall
    FROM emission_profiles
)
SELECT
    ((10 * r + n - 1) // n)::INTEGER AS decile, count(*) AS person_count, min(kg) AS min_kg, max(kg) AS max_kg,
    sum(kg) AS total_kg, sum(100 * kg / overall) AS share_pct,
    (SELECT sum((2 * r - n - 1) * kg / (n * overall)) FROM ranked) AS gini
FROM ranked
GROUP BY decile
