WITH waits AS (
    SELECT rtrim(id, ' ') AS payment_id, min(fetched_at) AS waiting_since
    FROM payments
    WHERE id IS NOT NULL AND status IN ('pending', 'in_process')
    GROUP BY ALL
)
SELECT DISTINCT ON (payment_id)
    payment_id, waiting_since, coalesce(status, 'waiting') AS outcome, fetched_at AS decided_at
FROM waits
LEFT JOIN payments ON rtrim(id, ' ') = payment_id AND fetched_at >= waiting_since
    AND status IN ('approved', 'cancelled', 'rejected')
ORDER BY fetched_at, status
