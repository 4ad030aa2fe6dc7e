SELECT
    rule_name, (SELECT count(*) FROM staged) AS n_checked, count(row_id) AS n_broken,
    min(row_id) AS first_row_id
FROM unnest([
    'payment_id', 'tax_id', 'amount', 'created_at', 'status', 'metadata', 'operation_type',
    'description'
]) r(rule_name)
LEFT JOIN staged ON CASE rule_name
    WHEN 'payment_id' THEN NOT regexp_full_match(coalesce(payment_id, ''), '[0-9]+')
    WHEN 'tax_id' THEN coalesce(tax_id, '') = ''
    WHEN 'amount' THEN amount IS NULL
    WHEN 'created_at' THEN created_at IS NULL
    WHEN 'status' THEN status IS DISTINCT FROM 'approved'
    WHEN 'metadata' THEN metadata = '{}'
    WHEN 'operation_type' THEN operation_type = 'pos_payment'
    ELSE {{has_dropped_phrase}}
END
GROUP BY rule_name
