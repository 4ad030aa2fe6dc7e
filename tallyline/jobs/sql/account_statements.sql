WITH lines (tax_id, line_kind, source_id, line_at, amount) AS (
    SELECT rtrim(tax_id, ' '), 'booked', ledger_id, paid_at, amount FROM ledger
    UNION ALL
    SELECT tax_id, 'open', row_id, created_at, amount FROM {{open_items}}
)
SELECT
    tax_id, row_number() OVER so_far AS line_no, line_kind, source_id, line_at, amount,
    coalesce(sum(amount) FILTER (line_kind = 'booked') OVER so_far, 0) AS booked_total,
    coalesce(sum(amount) FILTER (line_kind = 'open') OVER so_far, 0) AS open_total
FROM lines
WHERE {{has_account}}
WINDOW so_far AS (PARTITION BY tax_id ORDER BY line_at NULLS LAST, line_kind, source_id)
