-- CO2 per observed person and calendar week.
WITH weeks AS (
    SELECT week_start, people, person_days, coalesce(grams, 0) / 1000 AS co2_kg,
        7 * co2_kg / person_days AS co2_kg_per_person_week
    FROM (
        SELECT date_trunc('week', local_ts)::DATE AS week_start, count(DISTINCT id) AS people,
            count(DISTINCT (id, local_ts::DATE)) AS person_days
        FROM valid_points
        WHERE id IN (SELECT id FROM clean_individuals)
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT date_trunc('week', local_ts)::DATE AS week_start, sum(co2_g) AS grams FROM trip_segments GROUP BY ALL
    ) USING (week_start)
)
SELECT this.*, this.co2_kg_per_person_week / nullif(earlier.co2_kg_per_person_week, 0) AS previous_week_ratio
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.week_start = this.week_start - 7
