WITH mark AS (SELECT max(created_at) FROM staged), missed AS (
    SELECT DISTINCT ON (rtrim(payment_id, ' '))
        rtrim(payment_id, ' ') AS missed_id, tax_id, amount, created_at, fetched_at
    FROM {{ruled_payments}} p
    WHERE verdict = 'staged' AND payment_id IS NOT NULL
        AND created_at < (FROM mark) + INTERVAL 1 SECOND
        AND NOT EXISTS (FROM staged s WHERE rtrim(s.payment_id, ' ') = rtrim(p.payment_id, ' '))
    ORDER BY fetched_at, tax_id, amount, created_at
)
SELECT missed_id AS payment_id, tax_id, amount, created_at, fetched_at, CASE
    WHEN EXISTS (
        FROM payments p
        WHERE rtrim(id, ' ') = missed_id AND p.fetched_at < missed.fetched_at
            AND status IS DISTINCT FROM 'approved'
    ) THEN 'late_approval'
    WHEN created_at >= (FROM mark) THEN 'skipped_second'
    ELSE 'not_fetched'
END AS cause
FROM missed
