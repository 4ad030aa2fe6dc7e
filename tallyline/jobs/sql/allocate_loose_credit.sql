WITH credits AS (
    SELECT *, sum(amount) OVER (PARTITION BY tax_id ORDER BY paid_at NULLS LAST, ledger_id) AS upto
    FROM {{loose_entries}}
    WHERE amount > 0
), debts AS (
    SELECT *, sum(amount) OVER (PARTITION BY tax_id ORDER BY created_at NULLS LAST, row_id) AS upto
    FROM {{open_items}}
    WHERE amount > 0
)
SELECT ledger_id, row_id, tax_id, (
    least(c.upto, CAST(d.upto AS DECIMAL(38, 4)))
    - greatest(c.upto - c.amount, CAST(d.upto - d.amount AS DECIMAL(38, 4)))
) AS allocated
FROM credits c JOIN debts d USING (tax_id)
WHERE allocated > 0
