WITH source_rows (source_table, present, lookup_key, amount) AS (
    SELECT 'staged', 1, payment_id, amount FROM staged
    UNION ALL SELECT 'ledger', 1, payment_id, amount FROM ledger
    UNION ALL SELECT 'clinic_ledger', 1, payment_id, amount FROM clinic_ledger
    UNION ALL SELECT 'accounts', 1, account_number, NULL FROM accounts
    UNION ALL SELECT 'recipients', 1, name, NULL FROM recipients
)
SELECT
    source_table, count(present) AS n_rows, count(present) - count(lookup_key) AS n_null_keys,
    count(DISTINCT rtrim(lookup_key, ' ')) AS n_keys, sum(amount) AS total_amount
FROM unnest(['staged', 'ledger', 'clinic_ledger', 'accounts', 'recipients']) t(source_table)
LEFT JOIN source_rows USING (source_table)
GROUP BY ALL
