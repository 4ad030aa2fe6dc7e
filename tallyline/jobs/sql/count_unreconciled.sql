SELECT
    count(*) AS n_rows, count(DISTINCT rtrim(payment_id, ' ')) AS n_payments,
    (SELECT count(*) FROM {{report}}) AS n_reportable, coalesce(sum(amount), 0) AS total_amount,
    min(created_at) AS oldest_created_at
FROM {{forced}}
