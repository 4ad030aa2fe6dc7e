SELECT r.payment_id, status, reversed_at, count(*) AS n_entries, sum(amount) AS booked_amount
FROM {{reversals}} r JOIN {{entries}} e ON rtrim(e.payment_id, ' ') = r.payment_id
GROUP BY ALL
HAVING booked_amount > 0
