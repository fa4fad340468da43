WITH cells(table_name, id, texts, other_nulls, created_at, updated_at) AS (
    SELECT 'clientes', customer_id,
        [doc_no, first_name, last_name, email, phone, address, city, birth_text, registered_text, status_text],
        0, created_at, updated_at FROM src_customers
    UNION ALL SELECT 'productos', product_id, [product_code, product_name, category, status_text],
        (price IS NULL)::INTEGER, created_at, updated_at FROM src_products
    UNION ALL SELECT 'facturas', invoice_id, [invoice_no, issued_text, status_text], 0, created_at, updated_at
        FROM src_invoices
    UNION ALL SELECT 'detalles', line_id, [], 0, created_at, updated_at FROM src_lines
)
SELECT table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    sum(len(texts) - list_count(texts) + other_nulls + (updated_at IS NULL)::INTEGER)::BIGINT AS null_cells,
    coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS text_chars,
    greatest(max(created_at), max(updated_at)) AS last_change
FROM cells GROUP BY table_name
