SELECT customer_id, r.doc_no, r.email, r.phone, birth_text, registered_text,
    (r.email LIKE '%_@_%._%' AND r.email NOT LIKE '% %') IS NOT TRUE AS bad_email,
    regexp_full_match(regexp_replace(r.phone, '[ ()+-]', '', 'g'), '[0-9]{10,}') IS NOT TRUE AS bad_phone,
    (length(regexp_replace(r.doc_no, '[ -]', '', 'g')) = 10) IS NOT TRUE AS bad_doc,
    birth_date IS NULL AS bad_birth,
    registered_date IS NULL AS bad_registered
FROM src_customers r JOIN clean_customers USING (customer_id)
WHERE bad_email OR bad_phone OR bad_doc OR bad_birth OR bad_registered
