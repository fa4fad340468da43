SELECT line_id, invoice_id, product_id, quantity, unit_price, discount, line_total FROM src_lines
