-- The `earlier` rows, and those of the `scanned` records that the one `run` adds to them.
WITH resumed AS (
    SELECT coalesce(
        max(created_at) + INTERVAL 1 SECOND - INTERVAL 1 DAY, TIMESTAMP '2023-06-01'
    ) AS begins
    FROM (
        SELECT created_at FROM staged
        UNION ALL
        SELECT created_at FROM earlier WHERE verdict = 'staged'
    )
)
SELECT * FROM earlier
UNION ALL
SELECT p.*, run_no
FROM scanned p, run, resumed
WHERE window_end >= begins AND window_begin <= ends
    AND (created_at IS NULL OR created_at BETWEEN begins AND ends)
    AND NOT EXISTS (FROM staged s WHERE rtrim(s.payment_id, ' ') = rtrim(p.payment_id, ' '))
    AND NOT EXISTS (FROM earlier e WHERE rtrim(e.payment_id, ' ') = rtrim(p.payment_id, ' '))
    AND NOT EXISTS (
        FROM earlier e
        WHERE e.verdict = 'staged' AND e.payment_id IS NULL AND p.payment_id IS NULL
            AND e.tax_id IS NOT DISTINCT FROM p.tax_id AND e.amount = p.amount
            AND e.created_at = p.created_at
    )
