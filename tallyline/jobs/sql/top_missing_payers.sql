WITH payers AS (
    SELECT
        strftime(created_at, '%Y-%m') AS created_month, tax_id, count(*) AS n_items,
        coalesce(sum(amount), 0) AS open_amount
    FROM {{open_items}}
    WHERE tax_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    created_month, CAST(row_number() OVER ranking AS INTEGER) AS place, tax_id, n_items, open_amount
FROM payers
WINDOW ranking AS (PARTITION BY created_month ORDER BY open_amount DESC, tax_id)
QUALIFY place <= 10
