-- Changes between neighbouring legs.
SELECT *, 100 * transfer_count / sum(transfer_count) OVER (PARTITION BY from_mode) AS share_pct
FROM (
    SELECT from_mode, to_mode, count(*) AS transfer_count, count(DISTINCT id) AS people
    FROM (
        SELECT id, unnest(legs) AS from_mode, unnest(legs[2:]) AS to_mode
        FROM (
            SELECT id, [leg FOR leg IN [mode_1, mode_2, mode_3, mode_4, mode_5] IF leg IS NOT NULL] AS legs
            FROM clean_trips
        )
    )
    WHERE to_mode IS NOT NULL
    GROUP BY ALL
)
