WITH records AS (
    SELECT 'clientes' AS table_name, customer_id AS row_id, to_json(t) AS record FROM dst_customers t
    UNION ALL SELECT 'productos', product_id, to_json(t) FROM dst_products t
    UNION ALL SELECT 'facturas', invoice_id, to_json(t) FROM dst_invoices t
    UNION ALL SELECT 'detalles', line_id, to_json(t) FROM dst_lines t
),
constraints AS (
    SELECT table_name, rule, width, unnest(string_split(column_names, ' ')) AS column_name
    FROM (VALUES
        ('clientes', 'not_null', NULL, 'customer_id customer_key status source_ids loaded_at updated_at'),
        ('clientes', 'unique', NULL, 'customer_id customer_key doc_no email'),
        ('clientes', 'width', 50, 'doc_no phone'),
        ('clientes', 'width', 100, 'city'),
        ('clientes', 'width', 200, 'first_name last_name email'),
        ('clientes', 'width', 300, 'address'),
        ('clientes', 'allowed', NULL, 'status'),
        ('productos', 'not_null', NULL, 'product_id product_key product_code status source_ids loaded_at updated_at'),
        ('productos', 'unique', NULL, 'product_id product_key product_code'),
        ('productos', 'width', 50, 'product_code'),
        ('productos', 'width', 100, 'category'),
        ('productos', 'width', 200, 'product_name'),
        ('productos', 'allowed', NULL, 'status'),
        ('productos', 'range', NULL, 'price'),
        ('facturas', 'not_null', NULL, 'invoice_id invoice_key invoice_no customer_id customer_key status'),
        ('facturas', 'not_null', NULL, 'subtotal tax total loaded_at updated_at'),
        ('facturas', 'unique', NULL, 'invoice_id invoice_key invoice_no'),
        ('facturas', 'width', 50, 'invoice_no'),
        ('facturas', 'allowed', NULL, 'status'),
        ('facturas', 'range', NULL, 'subtotal tax total'),
        ('facturas', 'reference', NULL, 'customer_key'),
        ('detalles', 'not_null', NULL, 'line_id line_key invoice_id invoice_key product_id product_key'),
        ('detalles', 'not_null', NULL, 'quantity unit_price discount line_total loaded_at updated_at'),
        ('detalles', 'unique', NULL, 'line_id line_key'),
        ('detalles', 'range', NULL, 'quantity unit_price discount line_total'),
        ('detalles', 'reference', NULL, 'invoice_key product_key')
    ) listed(table_name, rule, width, column_names)
),
cells AS (
    SELECT table_name, column_name, rule, row_id, record ->> column_name AS value,
        CASE rule
            WHEN 'not_null' THEN value IS NULL
            WHEN 'unique' THEN count(*) OVER (PARTITION BY table_name, column_name, rule, value) > 1
            WHEN 'width' THEN length(value) > width
            WHEN 'allowed' THEN CASE table_name
                WHEN 'facturas' THEN value NOT IN ('PAGADA', 'PENDIENTE', 'ANULADA', 'EMITIDA', 'VENCIDA')
                ELSE value NOT IN ('ACTIVO', 'INACTIVO')
            END
            WHEN 'range' THEN try_cast(value AS DOUBLE) < 0 OR (column_name = 'quantity' AND try_cast(value AS DOUBLE) = 0)
            ELSE CASE column_name
                WHEN 'customer_key' THEN value IN (SELECT customer_key::VARCHAR FROM dst_customers)
                WHEN 'product_key' THEN value IN (SELECT product_key::VARCHAR FROM dst_products)
                ELSE value IN (SELECT invoice_key::VARCHAR FROM dst_invoices)
            END IS NOT TRUE
        END AS is_broken
    FROM constraints JOIN records USING (table_name)
    WHERE rule = 'not_null' OR value IS NOT NULL
)
SELECT table_name, column_name, rule,
    count(is_broken) AS rows_checked,
    count(*) FILTER (is_broken) AS violations,
    min(row_id) FILTER (is_broken) AS first_id
FROM constraints LEFT JOIN cells USING (table_name, column_name, rule)
GROUP BY ALL
