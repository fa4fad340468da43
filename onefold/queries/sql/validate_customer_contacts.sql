WITH contacts AS (
    SELECT r.*, c.email AS clean_email,
        coalesce(length(c.phone), 0) AS phone_digits, coalesce(length(c.doc_no), 0) AS doc_digits
    FROM src_customers r JOIN clean_customer_contacts c USING (customer_id)
)
SELECT 'cliente' AS entity, * FROM (
    SELECT customer_id AS source_id, 'correo' AS field, email AS original_value, CASE
        WHEN email IS NULL OR regexp_full_match(email, '[\t-\r\x{85}\p{Z}]*') THEN 'correo vacio o nulo'
        WHEN clean_email IS NULL THEN 'formato de correo invalido' END AS reason
    FROM contacts
    UNION ALL
    SELECT customer_id, 'telefono', phone, CASE
        WHEN phone IS NULL OR regexp_full_match(phone, '[\t-\r\x{85}\p{Z}]*') THEN 'telefono vacio o nulo'
        WHEN phone_digits NOT BETWEEN 7 AND 15 THEN 'cantidad de digitos fuera de rango (' || phone_digits || ')' END
    FROM contacts
    UNION ALL
    SELECT customer_id, 'documento', doc_no, CASE
        WHEN doc_no IS NULL OR regexp_full_match(doc_no, '[\t-\r\x{85}\p{Z}]*') THEN 'documento vacio o nulo'
        WHEN doc_digits < 5 THEN 'documento con muy pocos digitos (' || doc_digits || ')' END
    FROM contacts
) WHERE reason IS NOT NULL
