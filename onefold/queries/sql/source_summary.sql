SELECT
    (SELECT count(*) FROM src_customers) AS customer_count,
    (SELECT count(*) FROM src_products) AS product_count,
    count(*) AS invoice_count,
    (SELECT count(*) FROM src_lines) AS line_count,
    coalesce(sum(subtotal), 0) AS subtotal,
    coalesce(sum(tax), 0) AS tax,
    coalesce(sum(total), 0) AS total,
    (SELECT count(*) FROM load_log WHERE status = 'FALLIDO') AS load_errors
FROM src_invoices
