SELECT
    time_bucket(INTERVAL 10 MINUTES, created_at) AS period_start,
    coalesce(status, 'unknown') AS status, count(*) AS n_records,
    count(DISTINCT rtrim(payment_id, ' ')) AS n_payments, coalesce(sum(amount), 0) AS total_amount
FROM {{flat_payments}}
WHERE created_at IS NOT NULL
GROUP BY ALL
