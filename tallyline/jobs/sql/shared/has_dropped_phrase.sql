regexp_matches(description, 'Venta presencial|Producto|Pago Bank Transfer QR V3 3\.0')
