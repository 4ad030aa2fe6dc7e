SELECT *, booked_amount - amount AS difference
FROM (
    SELECT
        p.payment_id, row_id, p.amount, count(*) AS n_entries,
        coalesce(sum(e.amount), 0) AS booked_amount
    FROM {{first_copies}} p JOIN {{entries}} e ON rtrim(e.payment_id, ' ') = p.payment_id
    GROUP BY ALL
)
WHERE booked_amount <> amount
