SELECT
    payment_id, tax_id, {{alert_recipients}} AS recipients,
    'Transferencia no conciliada' AS subject,
    concat(
        'Estimado, se informa que la transacción ', payment_id, ' no pudo ser conciliada, ya que',
        ' no existe en la base de datos alguna cuenta corriente que se corresponda con el Cuit ',
        tax_id, '.', chr(10), 'Monto: ', transaction_amount, chr(10), 'Tipo de operación: ',
        operation_type, chr(10), 'Estado: ', status
    ) AS body,
    'TEXT' AS body_format
FROM {{ruled_payments}}
WHERE verdict = 'held'
