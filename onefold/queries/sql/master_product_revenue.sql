SELECT product_id, count(line_id) AS line_count, count(*) FILTER (source_product_id != product_id) AS moved_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS revenue,
    count(DISTINCT customer_id) AS buyers
FROM golden_products LEFT JOIN remap_lines USING (product_id) LEFT JOIN remap_invoices USING (invoice_id)
GROUP BY product_id
