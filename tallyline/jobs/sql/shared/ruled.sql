-- `records` with their values after all rules of the load, and their verdict.
WITH completed AS (
    SELECT
        * REPLACE (coalesce(tax_id, if(failed_rules = [], {{holder}}, NULL)) AS tax_id),
        tax_id AS given_tax_id
    FROM {{tagged}}
), checked AS (
    SELECT *, CASE
        WHEN length(payment_id) > 11 THEN 'payment_id_too_long'
        WHEN length(tax_id) > 20 THEN 'tax_id_too_long'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN created_at IS NULL THEN 'bad_date'
        WHEN length(description) > 100 THEN 'description_too_long'
        WHEN length(operation_type) > 20 THEN 'operation_type_too_long'
        WHEN length(status_detail) > 30 THEN 'status_detail_too_long'
    END AS reason
    FROM completed
)
SELECT *, CASE
    WHEN failed_rules <> [] THEN 'dropped'
    WHEN operation_type = 'money_transfer' AND NOT {{has_account}}
        AND description IS DISTINCT FROM 'Devolución de Percepciones Generales' THEN 'held'
    WHEN reason IS NOT NULL THEN 'rejected'
    ELSE 'staged'
END AS verdict
FROM checked
