WITH RECURSIVE nodes (json_path, value, fetched_at) AS (
    SELECT CAST(NULL AS VARCHAR), item, fetched_at
    FROM (SELECT unnest(results) AS item, fetched_at FROM {{responses}})
    WHERE json_type(item) = 'OBJECT'
    UNION ALL
    SELECT
        if(json_type(n.value) = 'ARRAY', json_path || '[]', concat_ws('.', json_path, child.key)),
        child.value, fetched_at
    FROM (FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')) n, json_each(n.value) child
)
SELECT
    json_path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(value)), 'null')
    END AS json_type,
    count(*) AS n_values, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
WHERE json_path IS NOT NULL
GROUP BY ALL
