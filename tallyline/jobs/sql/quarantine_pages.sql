SELECT
    poll_id, page_offset, fetched_at, body,
    CASE
        WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
        WHEN page IS NULL THEN 'not_json'
        ELSE 'no_results'
    END AS reason,
    bool_or(results IS NOT NULL) OVER (PARTITION BY poll_id, page_offset) AS recovered
FROM {{responses}}
QUALIFY results IS NULL
