WITH lines AS (
    SELECT line_no, '<tr>' || array_to_string([
        '<td>'
            || replace(replace(replace(coalesce(cell, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            || '</td>'
        FOR cell IN [payment_id, tax_id, CAST(amount AS VARCHAR), strftime(created_at, '%d/%m/%Y')]
    ], '') || '</tr>' AS html
    FROM {{report}}
), messages AS (
    SELECT
        (line_no + 999) // 1000 AS message_no, count(*) AS n_payments,
        string_agg(html, '' ORDER BY line_no) AS table_rows
    FROM lines
    GROUP BY ALL
)
SELECT
    message_no, n_payments,
    (
        SELECT string_agg(DISTINCT email, ';' ORDER BY email)
        FROM recipients
        WHERE upper(rtrim(name, ' ')) = 'OPERACIONES' AND email <> ''
    ) AS recipients,
    'Listado de transacciones no encontradas (' || message_no || ')' AS subject,
    '<h1>Listado de transacciones no encontradas</h1><table><thead><tr>'
        || '<th>Id de la transaccion</th><th>Cuit</th><th>Monto</th>'
        || '<th>Fecha de la transaccion</th></tr></thead><tbody>'
        || table_rows || '</tbody></table>' AS body,
    table_rows, 'HTML' AS body_format
FROM messages
