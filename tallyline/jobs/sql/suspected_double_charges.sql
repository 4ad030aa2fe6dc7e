WITH charges AS (
    SELECT
        payment_id, lag(payment_id) OVER alike AS previous_payment_id, tax_id, amount, created_at,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap
    FROM {{first_copies}}
    WHERE tax_id <> '' AND amount > 0 AND created_at IS NOT NULL
    WINDOW alike AS (PARTITION BY tax_id, amount ORDER BY created_at, row_id)
)
SELECT * EXCLUDE (gap), gap // 1000 AS gap_ms FROM charges WHERE gap <= 600000000
