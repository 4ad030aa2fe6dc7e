WITH pending AS (
    SELECT row_id, payment_id, tax_id, amount, created_at, {{hidden_by}} IS NULL AS in_report
    FROM staged
    WHERE NOT processed
    UNION ALL
    SELECT NULL, payment_id, tax_id, amount, created_at, {{hidden_by}} IS NULL
    FROM {{ruled_pages}} p
    WHERE verdict = 'staged' AND created_at <= TIMESTAMP '2024-09-30 12:00:00'
        AND created_at >= coalesce(
            (SELECT max(created_at) FROM staged) + INTERVAL 1 SECOND - INTERVAL 1 DAY,
            TIMESTAMP '2023-06-01'
        )
        AND NOT EXISTS (FROM staged s WHERE rtrim(s.payment_id, ' ') = rtrim(p.payment_id, ' '))
), candidates AS (
    SELECT *, row_number() OVER (
        ORDER BY created_at DESC NULLS LAST, row_id, tax_id, amount, in_report, payment_id
    ) AS turn
    FROM pending
    WHERE NOT {{is_recorded}}
)
SELECT row_id, payment_id, tax_id, amount, created_at, in_report, outcome FROM {{decided}}
UNION ALL
SELECT row_id, payment_id, tax_id, amount, created_at, false, 'recorded'
FROM pending
WHERE {{is_recorded}}
