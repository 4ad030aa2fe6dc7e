SELECT * REPLACE (rtrim(payment_id, ' ') AS payment_id, rtrim(tax_id, ' ') AS tax_id)
FROM staged
WHERE row_id IN (
    SELECT min(row_id) FROM staged
    WHERE rtrim(payment_id, ' ') <> ''
    GROUP BY rtrim(payment_id, ' ')
)
