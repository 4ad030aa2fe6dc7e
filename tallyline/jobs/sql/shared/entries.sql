SELECT 'main' AS book, ledger_id, payment_id, amount, recorded_at FROM ledger
UNION ALL
SELECT 'clinic', NULL, payment_id, amount, recorded_at FROM clinic_ledger
