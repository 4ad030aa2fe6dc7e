WITH observations AS (
    SELECT rtrim(id, ' ') AS payment_id, fetched_at, min(status) AS status
    FROM payments
    WHERE id IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM observations
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY payment_id ORDER BY fetched_at)
)
SELECT
    payment_id, CAST(row_number() OVER history AS INTEGER) AS version, status,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY payment_id ORDER BY fetched_at)
