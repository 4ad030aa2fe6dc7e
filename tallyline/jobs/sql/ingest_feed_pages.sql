SELECT
    payment_id, tax_id, amount, created_at, description, metadata, operation_type, status,
    status_detail, {{next_batch}} AS batch_id
FROM {{ruled_pages}}
WHERE verdict = 'staged' AND created_at <= TIMESTAMP '2024-09-30 12:00:00' AND created_at >= (
    SELECT coalesce(max(created_at) + INTERVAL 1 SECOND, TIMESTAMP '2023-06-01') FROM staged
)
