SELECT customer_id, group_size, count(invoice_id) AS invoices,
    count(*) FILTER (source_customer_id != customer_id) AS moved_invoices,
    coalesce(sum(total), 0) AS total, min(issued_date) AS first_issued, max(issued_date) AS last_issued
FROM golden_customers LEFT JOIN remap_invoices USING (customer_id) GROUP BY customer_id, group_size
