WITH loaded AS MATERIALIZED {{ruled_payments}}, dated AS (
    SELECT *, (
        SELECT min(opened_at) FROM account_openings
        WHERE rtrim(account_number, ' ') = rtrim(tax_id, ' ')
            AND opened_at <= TIMESTAMP '2024-10-31 12:00:00'
    ) AS opened_at
    FROM loaded
    WHERE verdict = 'held'
), known AS (
    SELECT payment_id FROM staged UNION SELECT payment_id FROM loaded WHERE verdict = 'staged'
), decided AS (
    SELECT
        payment_id, tax_id, amount, created_at, fetched_at, opened_at,
        CASE
            WHEN opened_at IS NULL THEN 'still_held'
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN payment_id IS NULL THEN 'released'
            WHEN rtrim(payment_id, ' ') IN (SELECT rtrim(payment_id, ' ') FROM known)
                OR 1 < row_number() OVER (
                    PARTITION BY rtrim(payment_id, ' '), opened_at IS NULL, reason IS NULL
                    ORDER BY fetched_at, tax_id, amount, created_at, payment_id
                ) THEN 'already_staged'
            ELSE 'released'
        END AS outcome
    FROM dated
)
SELECT *, if(outcome = 'released', {{next_batch}} + 1, NULL) AS batch_id FROM decided
