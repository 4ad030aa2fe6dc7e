WITH runs AS (
    SELECT *, CAST(amount * 100 AS HUGEINT) AS cents, sum(cents) OVER (ORDER BY row_id) AS last_cent
    FROM staged
    WHERE amount > 0
), points AS (
    SELECT ((2 * k - 1) * (SELECT sum(cents) FROM runs) + 999) // 1000 AS cent
    FROM generate_series(1, 500) t(k)
), drawn AS (
    SELECT row_id, payment_id, amount, CAST(count(*) AS INTEGER) AS n_points
    FROM runs JOIN points ON cent > last_cent - cents AND cent <= last_cent
    GROUP BY ALL
)
SELECT *, {{is_recorded}} AS recorded FROM drawn
