-- The outcome of each of the `candidates`, taken in the order of their `turn`.
SELECT *, CASE
    WHEN NOT known THEN 'no_account'
    WHEN payment_id IS NULL THEN 'post'
    WHEN turn = min(turn) FILTER (known) OVER (PARTITION BY rtrim(payment_id, ' ')) THEN 'post'
    ELSE 'already_posted'
END AS outcome
FROM (SELECT *, {{has_account}} AS known FROM candidates)
