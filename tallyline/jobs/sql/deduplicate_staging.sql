WITH groups AS (
    SELECT
        min(row_id) AS row_id, count(*) AS n_copies, bool_or(processed) AS processed,
        bool_or(reported IS TRUE) AS reported,
        count(DISTINCT (tax_id, amount, created_at)) > 1 AS conflicting
    FROM staged s
    GROUP BY rtrim(payment_id, ' '), if(rtrim(payment_id, ' ') <> '', NULL, s.row_id)
)
SELECT row_id, payment_id, tax_id, amount, created_at, groups.* EXCLUDE (row_id)
FROM staged JOIN groups USING (row_id)
