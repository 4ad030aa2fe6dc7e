-- Who pays for whom, in both directions, with a link from everybody to themselves.
WITH named AS (
    SELECT
        nullif(regexp_extract(tax_id, '^([0-9]{11}) *$', 1), '') AS payer,
        nullif(regexp_extract({{holder}}, '^[0-9]{11}$'), '') AS holder
    FROM staged
)
SELECT DISTINCT a, b
FROM named, unnest([payer, holder]) x(a), unnest([payer, holder]) y(b)
WHERE a IS NOT NULL AND b IS NOT NULL
