WITH batches AS (
    SELECT
        batch_id, min(ingested_at) AS loaded_at,
        lag(min(ingested_at)) OVER (ORDER BY batch_id) AS previous_loaded_at,
        max(max(created_at)) OVER (
            ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark_before
    FROM staged
    GROUP BY batch_id
), loaded AS (
    SELECT *, min(batch_id) OVER (PARTITION BY rtrim(payment_id, ' ')) AS first_batch FROM staged
)
SELECT
    batch_id, count(*) AS n_rows, count(*) FILTER (NOT processed) AS n_pending, loaded_at,
    previous_loaded_at, mark_before, count(*) FILTER (created_at <= mark_before) AS n_late,
    count(*) FILTER (rtrim(payment_id, ' ') <> '' AND first_batch < batch_id) AS n_restaged
FROM loaded JOIN batches USING (batch_id)
GROUP BY ALL
