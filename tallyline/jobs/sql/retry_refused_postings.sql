WITH candidates AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, row_id) AS turn
    FROM staged
    WHERE processed AND reported AND payment_id IS NOT NULL AND NOT {{is_recorded}}
)
SELECT row_id, payment_id, tax_id, amount, created_at, outcome FROM {{decided}}
