CASE
    WHEN description ILIKE '%venta presencial%' THEN 'description'
    WHEN lower(rtrim(status, ' ')) IS DISTINCT FROM 'approved' THEN 'status'
    WHEN rtrim(metadata, ' ') = '{}' THEN 'metadata'
    WHEN lower(rtrim(operation_type, ' ')) IN ('pos_payment', 'money_transfer')
        THEN 'operation_type'
END
