SELECT
    CAST(created_at AS DATE) AS paid_on, count(*) AS n_postings,
    count(DISTINCT rtrim(tax_id, ' ')) AS n_accounts, count(*) - count(payment_id) AS n_without_id,
    coalesce(sum(amount), 0) AS total_amount
FROM {{forced}}
WHERE outcome = 'post'
GROUP BY ALL
