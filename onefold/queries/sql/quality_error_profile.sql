SELECT entity, field, regexp_replace(reason, ' \(.*?\)', '', 'g') AS rule,
    count(*) AS errors,
    min(source_id) AS first_source_id,
    count(*) / CASE entity
        WHEN 'cliente' THEN (SELECT count(*) FROM src_customers)
        WHEN 'producto' THEN (SELECT count(*) FROM src_products)
        WHEN 'factura' THEN (SELECT count(*) FROM src_invoices)
        WHEN 'detalle' THEN (SELECT count(*) FROM src_lines) END AS rate
FROM quality_error_table GROUP BY 1, 2, 3
