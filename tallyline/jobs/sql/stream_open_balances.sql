SELECT tax_id, count(*) AS n_open, coalesce(sum(amount), 0) AS open_amount
FROM {{open_items}}
GROUP BY ALL
