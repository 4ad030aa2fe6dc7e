SELECT
    payment_id, tax_id, amount, created_at, description, metadata, operation_type, status,
    status_detail, {{next_batch}} AS batch_id
FROM {{ruled_payments}}
WHERE verdict = 'staged'
