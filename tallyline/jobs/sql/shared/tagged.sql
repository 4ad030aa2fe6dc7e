-- Flattened `records` after the link and telesales rules, with the drop rules that each fails.
WITH linked AS (
    SELECT * REPLACE (if(sub_unit = 'payment_link', 'link de pago', metadata) AS metadata)
    FROM {{flattened}}
), phoned AS (
    SELECT *, metadata = '{}' AND regexp_full_match(external_reference, '[0-9]+') AS by_phone
    FROM linked
), relabelled AS (
    SELECT * REPLACE (
        if(by_phone, external_reference, tax_id) AS tax_id,
        if(by_phone, 'Pago Televentas', operation_type) AS operation_type,
        if(by_phone, 'Pago Televentas', description) AS description,
        if(by_phone, 'Pago Televentas', metadata) AS metadata
    )
    FROM phoned
)
SELECT *, list_distinct([
    if(tax_id = '', 'tax_id', NULL),
    if(transaction_amount = '', 'amount', NULL),
    if(coalesce(date_created, '') = '', 'date', NULL),
    if(status IS DISTINCT FROM 'approved', 'status', NULL),
    if(metadata = '{}', 'metadata', NULL),
    if(operation_type = 'pos_payment', 'operation_type', NULL),
    if({{has_dropped_phrase}}, 'description', NULL)
]) AS failed_rules
FROM relabelled
