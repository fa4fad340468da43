WITH typed AS (
    SELECT 'birth' AS field, customer_id AS source_id, birth_text AS raw FROM src_customers
    UNION ALL SELECT 'registered', customer_id, registered_text FROM src_customers
    UNION ALL SELECT 'issued', invoice_id, issued_text FROM src_invoices
),
stripped AS (SELECT *, regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text FROM typed),
dated AS (
    SELECT *, CAST(CASE
        WHEN contains(text, '0000') THEN NULL
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
        WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
    END AS DATE) AS parsed
    FROM stripped
)
SELECT field, source_id, parsed,
    CASE WHEN parsed IS NOT NULL THEN 'parsed'
         WHEN text IS NULL OR lower(text) IN ('', 'sin fecha', 'n/a', 'null') THEN 'missing'
         ELSE 'invalid' END AS outcome
FROM dated
