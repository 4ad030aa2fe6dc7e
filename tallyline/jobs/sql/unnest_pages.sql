WITH pages AS {{responses}}, records AS {{unnested}}
SELECT
    poll_id, page_offset, item_no, payment_id, tax_id, amount, created_at, description, metadata,
    operation_type, status, status_detail, external_reference, sub_unit
FROM {{flattened}}
