WITH tidied AS (
    SELECT *, upper(regexp_replace(status_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS word
    FROM src_invoices
)
SELECT invoice_id,
    nullif(trim(regexp_replace(invoice_no, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS invoice_no,
    customer_id,
    parsed AS issued_date,
    CASE WHEN word IN ('PAGADA', 'PENDIENTE', 'ANULADA', 'EMITIDA', 'VENCIDA') THEN word ELSE 'EMITIDA' END AS status,
    subtotal, tax, total
FROM tidied JOIN parse_source_dates ON field = 'issued' AND source_id = invoice_id
