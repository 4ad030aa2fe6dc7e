SELECT ledger_id, row_id, i.payment_id, abs(epoch_us(created_at) - epoch_us(paid_at)) AS gap
FROM {{loose_entries}} e
JOIN {{open_items}} i ON e.tax_id = i.tax_id AND e.amount = i.amount
WHERE gap <= 48 * 3600 * 1000000::BIGINT
