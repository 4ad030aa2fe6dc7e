WITH opened AS (
    SELECT
        amount, if(json_valid(metadata), metadata, NULL) AS fields, NOT {{is_recorded}} AS missing
    FROM staged
)
SELECT
    if(json_type(fields, '$.plan') = 'VARCHAR', fields ->> '$.plan', NULL) AS plan_name,
    if(json_type(fields, '$.periodo') = 'VARCHAR', fields ->> '$.periodo', NULL) AS billing_period,
    count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    coalesce(sum(amount), 0) AS total_amount,
    coalesce(sum(amount) FILTER (missing), 0) AS missing_amount
FROM opened
GROUP BY ALL
