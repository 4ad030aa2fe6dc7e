SELECT
    payment_id, tax_id, amount, created_at, description, metadata, operation_type, status,
    status_detail, external_reference, sub_unit
FROM {{flat_payments}}
