SELECT 'invoice_customer' AS relation,
    (SELECT count(*) FROM src_invoices) AS child_rows,
    (SELECT count(*) FROM src_invoices ANTI JOIN src_customers USING (customer_id)) AS orphans,
    (SELECT count(*) FROM src_customers ANTI JOIN src_invoices USING (customer_id)) AS unused_parents
UNION ALL
SELECT 'line_invoice' AS relation,
    (SELECT count(*) FROM src_lines) AS child_rows,
    (SELECT count(*) FROM src_lines ANTI JOIN src_invoices USING (invoice_id)) AS orphans,
    (SELECT count(*) FROM src_invoices ANTI JOIN src_lines USING (invoice_id)) AS unused_parents
UNION ALL
SELECT 'line_product' AS relation,
    (SELECT count(*) FROM src_lines) AS child_rows,
    (SELECT count(*) FROM src_lines ANTI JOIN src_products USING (product_id)) AS orphans,
    (SELECT count(*) FROM src_products ANTI JOIN src_lines USING (product_id)) AS unused_parents
