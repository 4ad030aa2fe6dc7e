coalesce(rtrim(payment_id, ' ') IN (SELECT rtrim(payment_id, ' ') FROM {{entries}}), false)
