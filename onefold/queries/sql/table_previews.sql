(SELECT 'source' AS side, 'clientes' AS table_name, customer_id AS source_id,
    doc_no, first_name, last_name, email, phone, status_text AS status
 FROM src_customers ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'source' AS side, 'productos' AS table_name, product_id AS source_id,
    product_code, product_name, price, status_text AS status
 FROM src_products ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'source' AS side, 'facturas' AS table_name, invoice_id AS source_id,
    invoice_no, customer_id, subtotal, total
 FROM src_invoices ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'source' AS side, 'detalles' AS table_name, line_id AS source_id,
    invoice_id, product_id, quantity::DECIMAL(18, 2) AS quantity, line_total
 FROM src_lines ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'target' AS side, 'clientes' AS table_name, customer_id AS source_id,
    doc_no, first_name, last_name, email, phone, status
 FROM dst_customers ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'target' AS side, 'productos' AS table_name, product_id AS source_id,
    product_code, product_name, price, status
 FROM dst_products ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'target' AS side, 'facturas' AS table_name, invoice_id AS source_id,
    invoice_no, customer_id, subtotal, total
 FROM dst_invoices ORDER BY source_id LIMIT 100)
UNION ALL BY NAME
(SELECT 'target' AS side, 'detalles' AS table_name, line_id AS source_id,
    invoice_id, product_id, quantity::DECIMAL(18, 2) AS quantity, line_total
 FROM dst_lines ORDER BY source_id LIMIT 100)
