SELECT
    ledger_id, count(gap) AS n_candidates, first(row_id ORDER BY gap, row_id) AS row_id,
    first(p.payment_id ORDER BY gap, row_id) AS payment_id, min(gap) // 1000 AS gap_ms
FROM {{loose_entries}} LEFT JOIN {{possible_pairs}} p USING (ledger_id)
GROUP BY ledger_id
