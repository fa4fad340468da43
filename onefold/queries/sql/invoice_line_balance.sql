WITH sums AS (
    SELECT invoice_id, subtotal, count(line_id) AS line_count, coalesce(sum(line_total), 0) AS line_sum
    FROM src_invoices LEFT JOIN src_lines USING (invoice_id) GROUP BY ALL
)
SELECT invoice_id, if(line_count = 0, 'no_lines', 'mismatch') AS problem, subtotal, line_count, line_sum,
    subtotal - line_sum AS gap
FROM sums WHERE line_count = 0 OR abs(subtotal - line_sum) > 0.01
