CASE
    WHEN metadata = 'link de pago' THEN 'link'
    WHEN metadata = 'Pago Televentas' THEN 'telesales'
    WHEN operation_type = 'money_transfer' THEN 'transfer'
    ELSE 'checkout'
END
