SELECT
    max(created_at) AS latest_created_at,
    strftime(
        coalesce(max(created_at) + INTERVAL 1 SECOND, TIMESTAMP '2023-06-01'),
        '%Y-%m-%dT%H:%M:%S.%g-04:00'
    ) AS begin_date,
    '2024-09-30T12:00:00.000-04:00' AS end_date,
    {{next_batch}} AS next_batch_id
FROM staged
