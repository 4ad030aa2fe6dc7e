WITH groups AS (
    SELECT
        strftime(created_at, '%Y-%m') AS created_month, {{channel}} AS channel, count(*) AS n,
        list_sort(
            list(CAST(floor((epoch_us(recorded_at) - epoch_us(created_at)) / 1000) AS BIGINT))
        ) AS delays
    FROM {{first_recordings}}
    WHERE recorded_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    created_month, channel, n AS n_payments, delays[(50 * n + 99) // 100] AS p50_ms,
    delays[(90 * n + 99) // 100] AS p90_ms, delays[(99 * n + 99) // 100] AS p99_ms,
    delays[n] AS max_ms
FROM groups
