SELECT invoice_id, row_number() OVER (ORDER BY invoice_id) AS row_no, * EXCLUDE (invoice_id)
FROM invoices_with_customer
WHERE customer_id IN (SELECT customer_id FROM src_customers ORDER BY customer_id LIMIT 3)
