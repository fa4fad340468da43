SELECT invoice_id, invoice_no, coalesce(survivor_id, i.customer_id) AS customer_id,
    i.customer_id AS source_customer_id, issued_date, status, subtotal, tax, total
FROM clean_invoices i LEFT JOIN customer_survivor_map USING (customer_id)
