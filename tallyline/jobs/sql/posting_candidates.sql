SELECT
    row_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, row_id) AS line_no, payment_id,
    tax_id, amount, created_at, {{has_account}} AS has_account, {{hidden_by}} AS hidden_by
FROM staged
WHERE NOT processed AND NOT {{is_recorded}}
