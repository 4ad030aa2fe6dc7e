-- The objects in the results of `pages`, as `records`.
SELECT
    poll_id, page_offset, CAST(place - 1 AS INTEGER) AS item_no, fetched_at,
    item ->> '$.id' AS id,
    item ->> '$.payer.identification.number' AS payer_number,
    item ->> '$.transaction_amount' AS transaction_amount,
    item ->> '$.date_created' AS date_created,
    item ->> '$.description' AS description,
    nullif(CAST(item -> '$.metadata' AS VARCHAR), 'null') AS metadata,
    item ->> '$.operation_type' AS operation_type,
    item ->> '$.status' AS status,
    item ->> '$.status_detail' AS status_detail,
    item ->> '$.external_reference' AS external_reference,
    item ->> '$.point_of_interaction.business_info.sub_unit' AS sub_unit
FROM (
    SELECT
        poll_id, page_offset, fetched_at,
        unnest(results) AS item, generate_subscripts(results, 1) AS place
    FROM pages
)
WHERE json_type(item) = 'OBJECT'
