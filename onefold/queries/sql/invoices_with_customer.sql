SELECT invoice_id, invoice_no, issued_text, i.status_text, subtotal, tax, total,
    customer_id, doc_no, concat(first_name, ' ', last_name) AS customer_name, email, phone
FROM src_invoices i JOIN src_customers USING (customer_id)
