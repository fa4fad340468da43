SELECT 'clientes' AS table_name, (SELECT count(*) FROM src_customers) AS rows_in, count(*) AS rows_out,
    count(*) FILTER (group_size > 1) AS affected, NULL::DECIMAL(38, 2) AS amount
FROM golden_customers
UNION ALL
SELECT 'productos', (SELECT count(*) FROM src_products), count(*), count(*) FILTER (group_size > 1), NULL
FROM golden_products
UNION ALL
SELECT 'facturas', (SELECT count(*) FROM src_invoices), count(*), count(*) FILTER (customer_id != source_customer_id),
    coalesce(sum(total), 0)
FROM remap_invoices
UNION ALL
SELECT 'detalles', (SELECT count(*) FROM src_lines), count(*), count(*) FILTER (product_id != source_product_id),
    coalesce(sum(line_total), 0)
FROM remap_lines
UNION ALL
SELECT 'errores', NULL, count(*), NULL, NULL FROM quality_error_table
