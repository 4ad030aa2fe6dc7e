-- The payments table as `records`.
SELECT
    id, payer.identification.number AS payer_number, transaction_amount, date_created, description,
    metadata, operation_type, status, status_detail, external_reference,
    point_of_interaction.business_info.sub_unit AS sub_unit, fetched_at
FROM payments
