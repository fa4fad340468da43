WITH figures(metric, source_value, target_value) AS (
    SELECT 'clientes', (SELECT count(*) FROM src_customers), count(*) FROM dst_customers
    UNION ALL SELECT 'productos', (SELECT count(*) FROM src_products), count(*) FROM dst_products
    UNION ALL SELECT 'facturas', (SELECT count(*) FROM src_invoices), count(*) FROM dst_invoices
    UNION ALL SELECT 'detalles', (SELECT count(*) FROM src_lines), count(*) FROM dst_lines
    UNION ALL SELECT 'total_facturado', (SELECT coalesce(sum(total), 0) FROM src_invoices), coalesce(sum(total), 0)
        FROM dst_invoices
    UNION ALL SELECT 'mapeos', NULL, count(DISTINCT id) FROM (SELECT unnest(source_ids) AS id FROM dst_customers)
    UNION ALL SELECT 'grupos_consolidados', NULL, count(*) FROM dst_customers WHERE len(source_ids) > 1
)
SELECT *, target_value - source_value AS gap FROM figures
