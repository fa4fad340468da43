SELECT customer_id, c.doc_no, n.first_name, n.last_name, c.email, c.phone, n.address, n.city,
    b.parsed AS birth_date, r.parsed AS registered_date,
    CASE WHEN upper(regexp_replace(status_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
              IN ('INACTIVO', 'I', '0', 'FALSE', 'NO') THEN 'INACTIVO' ELSE 'ACTIVO' END AS status
FROM src_customers
JOIN clean_customer_names n USING (customer_id)
JOIN clean_customer_contacts c USING (customer_id)
JOIN parse_source_dates b ON b.field = 'birth' AND b.source_id = customer_id
JOIN parse_source_dates r ON r.field = 'registered' AND r.source_id = customer_id
