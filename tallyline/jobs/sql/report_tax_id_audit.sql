WITH judged AS (
    SELECT amount, {{channel}} AS channel, substring(metadata, 14, 11) AS cut, CASE
        WHEN NOT regexp_full_match(coalesce(cut, ''), '[0-9]{11}') THEN 'unusable'
        WHEN cut = rtrim(tax_id, ' ') THEN 'same'
        WHEN cut IN (SELECT rtrim(account_number, ' ') FROM accounts) THEN 'other_account'
        ELSE 'unknown_account'
    END AS verdict
    FROM staged
)
SELECT channel, verdict, count(*) AS n_rows, coalesce(sum(amount), 0) AS total_amount
FROM judged
GROUP BY ALL
