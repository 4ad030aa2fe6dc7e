coalesce(rtrim(tax_id, ' ') IN (SELECT rtrim(account_number, ' ') FROM accounts), false)
