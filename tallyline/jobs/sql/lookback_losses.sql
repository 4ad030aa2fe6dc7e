WITH taken AS (
    SELECT DISTINCT ON (rtrim(payment_id, ' ')) fetched_at, created_at, amount
    FROM {{ruled_payments}}
    WHERE verdict = 'staged' AND payment_id IS NOT NULL
    ORDER BY fetched_at, created_at, amount
), marked AS (
    SELECT *, max(created_at) OVER (
        ORDER BY fetched_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS mark
    FROM taken
), judged AS (
    SELECT *, created_at < mark + INTERVAL 1 SECOND - to_minutes(lookback_minutes) AS lost
    FROM unnest([0, 10, 60, 1440, 10080, 43200]) l(lookback_minutes) LEFT JOIN marked ON true
)
SELECT
    lookback_minutes, count(fetched_at) AS n_payments, count(*) FILTER (lost) AS n_lost,
    coalesce(sum(amount) FILTER (lost), 0) AS lost_amount
FROM judged
GROUP BY ALL
