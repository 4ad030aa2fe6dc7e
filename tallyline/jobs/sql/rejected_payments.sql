WITH records AS (
    SELECT
        *, payer.identification.number AS payer_number,
        point_of_interaction.business_info.sub_unit AS sub_unit,
        CAST(to_json(struct_update(p, fetched_at := strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f')))
            AS VARCHAR) AS payload
    FROM payments p
)
SELECT payment_id, tax_id, transaction_amount, date_created, fetched_at, reason, payload
FROM {{ruled}}
WHERE verdict = 'rejected'
