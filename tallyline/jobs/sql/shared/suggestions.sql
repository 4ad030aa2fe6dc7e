WITH unmatched AS (
    SELECT
        rtrim(tax_id, ' ') AS tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits,
        count(*) AS n_rows
    FROM staged
    WHERE NOT {{has_account}}
    GROUP BY ALL
), numbers AS (
    SELECT DISTINCT rtrim(account_number, ' ') AS number
    FROM accounts
    WHERE regexp_full_match(account_number, '[0-9]{11} *')
), slips AS (
    SELECT tax_id, number AS account_number, CASE
        WHEN digits = number THEN 'format'
        WHEN digits = number[3:10] THEN 'short'
        WHEN length(digits) <> 11 THEN NULL
        WHEN hamming(digits, number) = 1 THEN 'digit'
        WHEN hamming(digits, number) > 2 THEN NULL
        WHEN damerau_levenshtein(digits, number) = 1 THEN 'swap'
    END AS slip, n_rows
    FROM unmatched, numbers
)
SELECT *, count(*) OVER (PARTITION BY tax_id) AS n_suggestions FROM slips WHERE slip IS NOT NULL
