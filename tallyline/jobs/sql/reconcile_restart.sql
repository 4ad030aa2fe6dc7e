WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', fetched_at)) AS batch_id
    FROM {{ruled_payments}}
), taken AS (
    SELECT * FROM numbered
    WHERE verdict <> 'dropped'
    QUALIFY payment_id IS NULL
        OR batch_id = min(batch_id) OVER (PARTITION BY rtrim(payment_id, ' '))
), candidates AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, tax_id, amount, payment_id) AS turn
    FROM taken
    WHERE verdict = 'staged' AND NOT {{is_recorded}}
)
SELECT payment_id, tax_id, CAST(amount AS DECIMAL(19, 4)) AS amount, created_at, batch_id
FROM {{decided}}
WHERE outcome = 'post'
