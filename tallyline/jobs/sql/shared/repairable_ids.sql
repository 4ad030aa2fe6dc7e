SELECT
    book, ledger_id, e.payment_id AS written_id, i.payment_id, row_id,
    (e.amount = i.amount) IS TRUE AS same_amount
FROM {{entries}} e
JOIN {{open_items}} i ON ltrim(regexp_extract(e.payment_id, '[0-9]+'), '0') = i.payment_id
WHERE NOT EXISTS (FROM staged s WHERE rtrim(s.payment_id, ' ') = rtrim(e.payment_id, ' '))
