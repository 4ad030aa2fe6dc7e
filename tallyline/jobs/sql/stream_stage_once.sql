SELECT DISTINCT rtrim(payment_id, ' ') AS payment_id, tax_id, amount, created_at
FROM {{ruled_payments}} p
WHERE verdict = 'staged' AND payment_id IS NOT NULL
    AND NOT EXISTS (FROM staged s WHERE rtrim(s.payment_id, ' ') = rtrim(p.payment_id, ' '))
