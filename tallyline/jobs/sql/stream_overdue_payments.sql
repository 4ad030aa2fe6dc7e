SELECT row_id, payment_id, tax_id, amount, created_at, created_at + INTERVAL 24 HOURS AS due_at
FROM staged s
WHERE rtrim(payment_id, ' ') <> '' AND created_at IS NOT NULL AND NOT EXISTS (
    FROM {{entries}} e
    WHERE rtrim(e.payment_id, ' ') = rtrim(s.payment_id, ' ')
        AND recorded_at BETWEEN created_at - INTERVAL 24 HOURS AND created_at + INTERVAL 24 HOURS
)
