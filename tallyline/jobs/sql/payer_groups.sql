WITH RECURSIVE links AS {{payer_links}}, reached (tax_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = tax_id AND origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT tax_id, min(origin) AS group_id FROM reached GROUP BY ALL)
