SELECT line_id, invoice_id, coalesce(survivor_id, l.product_id) AS product_id, l.product_id AS source_product_id,
    quantity, unit_price, discount, line_total
FROM src_lines l LEFT JOIN product_groups USING (product_id)
