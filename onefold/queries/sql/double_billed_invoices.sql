SELECT customer_id, issued_date, total, count(*) AS invoices, min(invoice_id) AS first_invoice_id,
    count(DISTINCT invoice_no) AS invoice_numbers, count(DISTINCT source_customer_id) AS source_customers
FROM remap_invoices WHERE issued_date IS NOT NULL AND status != 'ANULADA'
GROUP BY ALL HAVING count(*) > 1
