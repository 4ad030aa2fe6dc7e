WITH judged AS (
    SELECT
        tax_id, amount, coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS period,
        {{channel}} AS sold_by, NOT {{is_recorded}} AS missing
    FROM staged
)
SELECT
    coalesce(period, 'all') AS created_month, coalesce(sold_by, 'all') AS channel,
    count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    count(DISTINCT rtrim(tax_id, ' ')) FILTER (missing) AS n_missing_payers,
    coalesce(sum(amount) FILTER (missing), 0) AS missing_amount, n_missing / n_rows AS missing_share
FROM judged
GROUP BY CUBE (period, sold_by)
HAVING n_rows > 0
