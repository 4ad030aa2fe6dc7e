SELECT * REPLACE (rtrim(tax_id, ' ') AS tax_id)
FROM ledger
WHERE NOT regexp_matches(coalesce(payment_id, ''), '[0-9]')
