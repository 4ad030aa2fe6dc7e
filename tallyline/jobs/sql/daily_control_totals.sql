WITH matched AS (
    SELECT *, CASE
        WHEN NOT {{is_recorded}} THEN 'missing'
        WHEN (rtrim(payment_id, ' ') IN (SELECT rtrim(payment_id, ' ') FROM ledger)) IS NOT TRUE
            THEN 'clinic'
        WHEN rtrim(payment_id, ' ') IN (SELECT rtrim(payment_id, ' ') FROM clinic_ledger)
            THEN 'both'
        ELSE 'main'
    END AS match_state
    FROM staged
)
SELECT
    CAST(created_at AS DATE) AS created_on, match_state, count(*) AS n_rows,
    count(*) FILTER (NOT processed) AS n_pending, coalesce(sum(amount), 0) AS total_amount
FROM matched
GROUP BY ALL
