WITH attempts AS (
    SELECT rtrim(tax_id, ' ') AS payer, rtrim(payment_id, ' ') AS id, created_at, status
    FROM {{flat_payments}}
    WHERE payer <> '' AND payment_id IS NOT NULL AND created_at IS NOT NULL
), spaced AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY payer ORDER BY created_at) AS pause
    FROM attempts
), numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 30 MINUTES) OVER (
        PARTITION BY payer ORDER BY created_at
    ) AS session_no
    FROM spaced
)
SELECT
    payer AS tax_id, min(created_at) AS first_at, max(created_at) AS last_at,
    count(DISTINCT id) AS n_attempts, count(DISTINCT id) FILTER (status = 'approved') AS n_approved,
    count(DISTINCT id) FILTER (status = 'rejected') AS n_rejected
FROM numbered
GROUP BY payer, session_no
