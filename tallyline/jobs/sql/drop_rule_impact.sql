WITH records AS {{delivered}}
SELECT
    rule_name,
    count(failed_rules) AS n_failing,
    count(*) FILTER (len(failed_rules) = 1) AS n_only,
    coalesce(sum(amount) FILTER (len(failed_rules) = 1), 0) AS amount_only
FROM unnest(
    ['tax_id', 'amount', 'date', 'status', 'metadata', 'operation_type', 'description']
) r(rule_name)
LEFT JOIN {{tagged}} ON list_contains(failed_rules, rule_name)
GROUP BY ALL
