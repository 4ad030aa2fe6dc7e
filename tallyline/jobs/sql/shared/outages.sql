WITH hours AS (
    SELECT
        date_trunc('hour', created_at) AS begins, count(*) AS n,
        count(*) FILTER ((recorded_at <= created_at + INTERVAL 1 HOUR) IS NOT TRUE) AS late
    FROM {{first_recordings}}
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (ORDER BY begins)
        - row_number() OVER (PARTITION BY 2 * late > n ORDER BY begins) AS island
    FROM hours
)
SELECT
    min(begins) AS first_hour, max(begins) AS last_hour, count(*) AS n_hours,
    CAST(sum(n) AS BIGINT) AS n_payments, CAST(sum(late) AS BIGINT) AS n_late
FROM islands
WHERE 2 * late > n
GROUP BY island
HAVING n_hours >= 3
