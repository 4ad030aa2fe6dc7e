SELECT
    row_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, row_id) AS line_no, payment_id,
    tax_id, substring(metadata, 14, 11) AS metadata_tax_id, amount, created_at
FROM staged
WHERE NOT processed AND NOT {{is_recorded}} AND {{hidden_by}} IS NULL
