SELECT group_id, group_size, count(DISTINCT doc_no) AS doc_count, count(DISTINCT birth_date) AS birth_date_count,
    count(invoice_id) AS invoices, coalesce(sum(total), 0) AS total
FROM customer_groups JOIN clean_customers USING (customer_id) LEFT JOIN src_invoices USING (customer_id)
GROUP BY group_id, group_size HAVING doc_count > 1 OR birth_date_count > 1
