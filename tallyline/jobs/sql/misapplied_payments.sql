SELECT
    ledger_id, rtrim(e.payment_id, ' ') AS payment_id, min(row_id) AS row_id,
    rtrim(e.tax_id, ' ') AS booked_tax_id,
    arg_min(rtrim(s.tax_id, ' '), row_id) AS expected_tax_id, e.amount
FROM ledger e
JOIN (FROM staged WHERE {{has_account}}) s ON rtrim(s.payment_id, ' ') = rtrim(e.payment_id, ' ')
WHERE rtrim(e.payment_id, ' ') <> '' AND e.tax_id IS NOT NULL AND NOT EXISTS (
    FROM staged t
    WHERE rtrim(t.payment_id, ' ') = rtrim(e.payment_id, ' ')
        AND rtrim(t.tax_id, ' ') = rtrim(e.tax_id, ' ')
)
GROUP BY ALL
