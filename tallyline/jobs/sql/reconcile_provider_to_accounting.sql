WITH pages AS (
    SELECT * FROM {{walked_pages}} WHERE complete
), records AS {{unnested}}, scanned AS MATERIALIZED (
    SELECT * FROM {{ruled}} JOIN {{poll_windows}} USING (poll_id)
    WHERE verdict <> 'dropped'
        AND (created_at IS NULL OR created_at BETWEEN window_begin AND window_end)
), july AS MATERIALIZED (
    WITH run AS (SELECT 1 AS run_no, TIMESTAMP '2024-07-31 12:00:00' AS ends),
        earlier AS (SELECT *, 0 AS run_no FROM scanned LIMIT 0)
    FROM {{taken_so_far}}
), august AS MATERIALIZED (
    WITH run AS (SELECT 2 AS run_no, TIMESTAMP '2024-08-31 12:00:00' AS ends),
        earlier AS (FROM july)
    FROM {{taken_so_far}}
), september AS MATERIALIZED (
    WITH run AS (SELECT 3 AS run_no, TIMESTAMP '2024-09-30 12:00:00' AS ends),
        earlier AS (FROM august)
    FROM {{taken_so_far}}
), pending AS (
    SELECT *, 1 AS run_no FROM staged WHERE NOT processed
    UNION ALL BY NAME
    SELECT * FROM september WHERE verdict = 'staged'
), candidates AS (
    SELECT *, row_number() OVER (
        ORDER BY created_at DESC NULLS LAST, row_id, tax_id, amount, {{hidden_by}} IS NULL,
            payment_id
    ) AS turn
    FROM pending
    WHERE NOT {{is_recorded}}
)
SELECT
    payment_id, tax_id, CAST(amount AS DECIMAL(19, 4)) AS amount, created_at AS paid_at,
    {{next_batch}} + run_no - 1 AS batch_id
FROM {{decided}}
WHERE outcome = 'post'
