WITH counted AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTES, created_at) - to_minutes(back) AS period_start,
        NOT {{is_recorded}} AS missing
    FROM staged, range(0, 60, 10) r(back)
    WHERE created_at IS NOT NULL
)
SELECT period_start, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing
FROM counted
GROUP BY ALL
HAVING n_missing >= 2 AND 2 * n_missing > n_rows
