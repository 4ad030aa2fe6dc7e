SELECT
    CAST(fetched_at AS DATE) AS fetched_on,
    {{channel}} AS channel,
    count(*) AS n_records,
    count(*) FILTER (verdict = 'dropped') AS n_dropped,
    count(*) FILTER (verdict = 'held') AS n_held,
    count(*) FILTER (verdict = 'rejected') AS n_rejected,
    count(*) FILTER (verdict = 'staged') AS n_staged,
    count(tax_id) FILTER (verdict = 'staged' AND given_tax_id IS NULL) AS n_recovered,
    coalesce(sum(amount) FILTER (verdict = 'staged'), 0) AS staged_amount
FROM {{ruled_payments}}
GROUP BY ALL
