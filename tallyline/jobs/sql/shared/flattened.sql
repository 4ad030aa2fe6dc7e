-- `records` with typed values and evenly spaced metadata.
SELECT
    * EXCLUDE (id, payer_number, metadata),
    id AS payment_id,
    payer_number AS tax_id,
    CASE
        WHEN regexp_full_match(transaction_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND abs(TRY_CAST(transaction_amount AS DECIMAL(38, 20))) < 99999999.995
        THEN CAST(round(TRY_CAST(transaction_amount AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
    END AS amount,
    TRY_CAST(
        regexp_extract(
            date_created,
            '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
            1
        ) AS TIMESTAMP
    ) AS created_at,
    array_to_string(
        [
            CASE WHEN token IN (':', ',') THEN token || ' ' ELSE token END
            FOR token IN regexp_extract_all(metadata, '(?s)"(\\.|[^"\\])*"|[:,]|[^\s":,]+')
        ],
        ''
    ) AS metadata
FROM records
