SELECT p.*, (
    SELECT min(recorded_at) FROM {{entries}} e WHERE rtrim(e.payment_id, ' ') = p.payment_id
) AS recorded_at
FROM {{first_copies}} p
WHERE created_at IS NOT NULL
