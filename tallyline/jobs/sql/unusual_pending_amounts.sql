WITH history AS (
    SELECT
        rtrim(tax_id, ' ') AS payer, count(*) AS n_history,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount
    FROM staged
    WHERE processed AND amount > 0
    GROUP BY ALL
)
SELECT row_id, payer AS tax_id, amount, usual_amount, n_history
FROM staged JOIN history ON rtrim(tax_id, ' ') = payer
WHERE NOT processed AND n_history >= 5 AND amount > 10 * usual_amount
