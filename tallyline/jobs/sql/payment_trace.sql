WITH sightings (written_id, place, seen_at) AS (
    SELECT id, 'feed', fetched_at FROM payments
    UNION ALL SELECT payment_id, 'staged', ingested_at FROM staged
    UNION ALL SELECT payment_id, book, recorded_at FROM {{entries}}
    UNION ALL SELECT payment_id, 'requests', NULL FROM force_requests
)
SELECT
    rtrim(written_id, ' ') AS payment_id,
    count(*) FILTER (place = 'feed') AS n_delivered,
    count(*) FILTER (place = 'staged') AS n_staged,
    count(*) FILTER (place = 'main') AS n_main,
    count(*) FILTER (place = 'clinic') AS n_clinic,
    count(*) FILTER (place = 'requests') AS n_requests,
    min(seen_at) FILTER (place = 'feed') AS first_fetched_at,
    min(seen_at) FILTER (place = 'staged') AS first_ingested_at,
    min(seen_at) FILTER (place IN ('main', 'clinic')) AS first_recorded_at
FROM sightings
WHERE payment_id <> ''
GROUP BY ALL
