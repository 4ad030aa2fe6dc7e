WITH pages AS {{responses}}, known (id) AS (
    SELECT payment_id FROM staged UNION SELECT id FROM payments UNION SELECT id FROM {{unnested}}
)
SELECT * FROM {{entries}}
WHERE rtrim(payment_id, ' ') <> ''
    AND NOT EXISTS (FROM known WHERE rtrim(id, ' ') = rtrim(payment_id, ' '))
