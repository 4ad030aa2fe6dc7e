SELECT
    rtrim(payment_id, ' ') AS payment_id, count(*) FILTER (book = 'main') AS n_main,
    count(*) FILTER (book = 'clinic') AS n_clinic, count(*) FILTER (amount < 0) AS n_cancelling,
    sum(amount) AS booked_amount, max(amount) AS largest_amount,
    min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM {{entries}}
WHERE rtrim(payment_id, ' ') <> ''
GROUP BY ALL
HAVING count(*) FILTER (amount > 0) >= 2
