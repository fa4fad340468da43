SELECT customer_id,
    nullif(regexp_replace(lower(doc_no), '[ .-]', '', 'g'), '') AS doc,
    CASE WHEN replace(email, ' ', '') LIKE '%_@_%._%' THEN lower(replace(email, ' ', '')) END AS mail,
    nullif(regexp_extract(regexp_replace(phone, '[ ()+.-]', '', 'g'), '^[0-9]{10,}$'), '') AS tel,
    concat(first_name, ' ', last_name) AS name
FROM src_customers
