WITH aged AS (
    SELECT
        tax_id, amount, {{has_account}} AS has_account,
        (SELECT CAST(max(created_at) AS DATE) FROM staged) - CAST(created_at AS DATE) AS age
    FROM {{open_items}}
)
SELECT
    tax_id, has_account, count(*) AS n_items, CAST(max(age) AS INTEGER) AS oldest_days,
    coalesce(sum(amount) FILTER (age BETWEEN 0 AND 30), 0) AS amount_0_30,
    coalesce(sum(amount) FILTER (age BETWEEN 31 AND 90), 0) AS amount_31_90,
    coalesce(sum(amount) FILTER (age > 90), 0) AS amount_over_90,
    coalesce(sum(amount) FILTER (age IS NULL), 0) AS amount_undated
FROM aged
GROUP BY ALL
