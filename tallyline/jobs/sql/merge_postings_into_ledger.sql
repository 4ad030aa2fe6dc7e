WITH merged AS (
    SELECT 'existing' AS origin, ledger_id AS origin_id, payment_id, tax_id, amount, paid_at
    FROM ledger
    UNION ALL
    SELECT 'forced', row_id, payment_id, tax_id, amount, created_at
    FROM {{forced}}
    WHERE outcome = 'post'
), candidates AS (
    SELECT *, request_id AS turn
    FROM force_requests r
    WHERE NOT EXISTS (FROM merged m WHERE rtrim(m.payment_id, ' ') = rtrim(r.payment_id, ' '))
)
SELECT * FROM merged
UNION ALL
SELECT 'requested', request_id, payment_id, tax_id, amount, paid_at
FROM {{decided}}
WHERE outcome = 'post'
