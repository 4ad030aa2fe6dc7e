SELECT
    payment_id, tax_id, amount, created_at, status, metadata, operation_type, description,
    verdict <> 'dropped' AS eligible
FROM {{ruled_payments}}
WHERE verdict <> 'held'
