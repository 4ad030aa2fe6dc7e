WITH last_reversals AS (
    SELECT DISTINCT ON (payment_id) rtrim(id, ' ') AS payment_id, status, fetched_at AS reversed_at
    FROM payments
    WHERE payment_id <> '' AND status IN ('refunded', 'charged_back')
    ORDER BY fetched_at DESC, status
)
SELECT * FROM last_reversals
WHERE NOT EXISTS (
    FROM payments p
    WHERE rtrim(id, ' ') = payment_id AND p.status = 'approved' AND fetched_at > reversed_at
)
