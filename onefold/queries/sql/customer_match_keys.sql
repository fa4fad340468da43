SELECT customer_id, 'doc' AS key_type, doc_no AS key_value FROM clean_customer_contacts WHERE doc_no IS NOT NULL
UNION ALL SELECT customer_id, 'email', email FROM clean_customer_contacts WHERE email IS NOT NULL
UNION ALL SELECT customer_id, 'phone', phone FROM clean_customer_contacts WHERE length(phone) >= 10
