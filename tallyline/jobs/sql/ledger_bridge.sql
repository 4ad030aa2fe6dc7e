WITH steps (created_at, step, amount) AS (
    SELECT created_at, 'without_id', amount
    FROM staged
    WHERE coalesce(rtrim(payment_id, ' '), '') = ''
    UNION ALL
    SELECT p.created_at, 'copy', s.amount
    FROM {{first_copies}} p
    JOIN staged s ON rtrim(s.payment_id, ' ') = p.payment_id AND s.row_id <> p.row_id
    UNION ALL
    SELECT created_at, if({{is_recorded}}, 'recorded', 'unrecorded'), amount FROM {{first_copies}}
    UNION ALL
    SELECT created_at, 'entry', e.amount
    FROM {{first_copies}} p JOIN {{entries}} e ON rtrim(e.payment_id, ' ') = p.payment_id
)
SELECT
    coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS created_month,
    coalesce(sum(amount) FILTER (step <> 'entry'), 0) AS staged_amount,
    coalesce(sum(amount) FILTER (step = 'without_id'), 0) AS without_id,
    coalesce(sum(amount) FILTER (step = 'copy'), 0) AS further_copies,
    coalesce(sum(amount) FILTER (step = 'unrecorded'), 0) AS unrecorded,
    coalesce(sum(CASE step WHEN 'entry' THEN amount WHEN 'recorded' THEN -amount END), 0)
        AS booking_differences,
    coalesce(sum(amount) FILTER (step = 'entry'), 0) AS booked_amount
FROM steps
GROUP BY ALL
