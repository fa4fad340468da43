WITH net AS (
    SELECT invoice_id, CAST(coalesce(sum(quantity * unit_price::DECIMAL(28, 2) - discount), 0) AS DECIMAL(28, 2)) AS amount
    FROM src_invoices LEFT JOIN src_lines USING (invoice_id) GROUP BY invoice_id
)
SELECT invoice_id,
    amount::DECIMAL(38, 2) AS subtotal,
    round(amount * 0.15, 2)::DECIMAL(38, 2) AS tax,
    (amount + round(amount * 0.15, 2))::DECIMAL(38, 2) AS total
FROM net
