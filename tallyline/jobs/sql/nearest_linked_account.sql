WITH RECURSIVE links AS {{payer_links}}, people AS (
    SELECT *, {{has_account}} AS has_account FROM (SELECT DISTINCT a AS tax_id FROM links)
), reached (tax_id, account_number, hops) USING KEY (tax_id) AS (
    SELECT tax_id, tax_id, 0 FROM people WHERE has_account
    UNION ALL
    SELECT b, min(account_number), min(hops) + 1
    FROM reached JOIN links ON a = tax_id
    WHERE b NOT IN (SELECT tax_id FROM recurring.reached)
    GROUP BY b
)
SELECT tax_id, account_number, hops
FROM people LEFT JOIN reached USING (tax_id)
WHERE NOT has_account
