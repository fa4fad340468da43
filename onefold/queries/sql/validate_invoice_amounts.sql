SELECT 'factura' AS entity, invoice_id AS source_id, 'total' AS field, total::VARCHAR AS original_value,
    'total (' || total || ') no coincide con subtotal + iva (' || computed || ')' AS reason
FROM (SELECT *, subtotal::DECIMAL(28, 2) + tax AS computed FROM src_invoices) WHERE abs(total - computed) > 0.01
UNION ALL
SELECT 'factura', invoice_id, 'subtotal', subtotal::VARCHAR, 'subtotal negativo' FROM src_invoices WHERE subtotal < 0
UNION ALL
SELECT 'factura', invoice_id, 'iva', tax::VARCHAR, 'iva negativo' FROM src_invoices WHERE tax < 0
