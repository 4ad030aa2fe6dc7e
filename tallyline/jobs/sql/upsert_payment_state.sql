SELECT
    rtrim(payment_id, ' ') AS payment_id, status, amount, tax_id, created_at,
    min(fetched_at) OVER deliveries AS first_fetched_at, fetched_at AS last_fetched_at
FROM {{flat_payments}}
WHERE payment_id IS NOT NULL
WINDOW deliveries AS (PARTITION BY rtrim(payment_id, ' '))
QUALIFY row_number() OVER (
    deliveries ORDER BY fetched_at DESC, status, amount, tax_id, created_at
) = 1
