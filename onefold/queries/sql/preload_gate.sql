WITH figures(check_name, expected, actual) AS (
    SELECT 'min_customers', 1000, count(*) FROM src_customers
    UNION ALL SELECT 'invoices_kept', (SELECT count(*) FROM src_invoices), count(*) FROM remap_invoices
    UNION ALL SELECT 'lines_kept', (SELECT count(*) FROM src_lines), count(*) FROM remap_lines
    UNION ALL SELECT 'total_kept', (SELECT coalesce(sum(total), 0) FROM src_invoices), coalesce(sum(total), 0)
        FROM remap_invoices
    UNION ALL SELECT 'invoices_without_customer', 0, count(*)
        FROM remap_invoices ANTI JOIN golden_customers USING (customer_id)
    UNION ALL SELECT 'lines_without_invoice', 0, count(*) FROM remap_lines ANTI JOIN remap_invoices USING (invoice_id)
    UNION ALL SELECT 'lines_without_product', 0, count(*) FROM remap_lines ANTI JOIN golden_products USING (product_id)
)
SELECT check_name, expected::DECIMAL(38, 2) AS expected, actual::DECIMAL(38, 2) AS actual,
    if(check_name = 'min_customers', actual >= expected, abs(actual - expected) <= 0.01) AS ok
FROM figures
