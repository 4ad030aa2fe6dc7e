WITH latest AS (
    SELECT DISTINCT ON (id)
        rtrim(payment_id, ' ') AS id, rtrim(tax_id, ' ') AS feed_tax_id, amount AS feed_amount,
        created_at AS feed_created_at
    FROM {{ruled_payments}}
    WHERE verdict = 'staged'
    ORDER BY fetched_at DESC, feed_tax_id, amount, created_at
), delivered AS (
    SELECT * REPLACE (rtrim(payment_id, ' ') AS payment_id, rtrim(tax_id, ' ') AS tax_id)
    FROM staged
    WHERE nullif(rtrim(payment_id, ' '), '') IN (SELECT rtrim(id, ' ') FROM payments)
)
SELECT
    row_id, payment_id,
    CASE
        WHEN id IS NULL THEN 'not_accepted'
        WHEN tax_id IS NOT DISTINCT FROM feed_tax_id AND amount = feed_amount
            AND created_at = feed_created_at THEN 'same'
        ELSE 'differs'
    END AS verdict,
    tax_id, feed_tax_id, amount, feed_amount, created_at, feed_created_at
FROM delivered LEFT JOIN latest ON id = payment_id
