WITH compared AS (
    SELECT invoice_id, s.total AS now, t.total AS stored, concat_ws(',',
        if(s.invoice_no IS DISTINCT FROM t.invoice_no, 'invoice_no', NULL),
        if(s.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
        if(s.issued_date IS DISTINCT FROM t.issued_date, 'issued_date', NULL),
        if(s.status IS DISTINCT FROM t.status, 'status', NULL),
        if(s.subtotal IS DISTINCT FROM t.subtotal, 'subtotal', NULL),
        if(s.tax IS DISTINCT FROM t.tax, 'tax', NULL),
        if(s.total IS DISTINCT FROM t.total, 'total', NULL)) AS changed
    FROM remap_invoices s FULL JOIN dst_invoices t USING (invoice_id)
)
SELECT invoice_id,
    CASE WHEN stored IS NULL THEN 'source_only' WHEN now IS NULL THEN 'target_only' ELSE 'different' END AS state,
    if(state = 'different', changed, NULL) AS changed_columns,
    coalesce(now, 0)::DECIMAL(38, 2) - coalesce(stored, 0) AS total_gap
FROM compared WHERE changed != ''
