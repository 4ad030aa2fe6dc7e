WITH candidates AS (SELECT *, request_id AS turn FROM force_requests), answered AS (
    SELECT request_id, payment_id, tax_id, amount, paid_at, CASE
        WHEN known AND rtrim(payment_id, ' ') IN (SELECT rtrim(payment_id, ' ') FROM ledger)
            THEN 'already_posted'
        ELSE outcome
    END AS outcome
    FROM {{decided}}
)
SELECT *, CASE outcome
    WHEN 'no_account' THEN 'No se encuentra la cuenta corriente'
    WHEN 'already_posted' THEN 'Ya existe esa transaccion'
END AS message
FROM answered
