WITH compact AS (
    SELECT *, replace(lower(regexp_replace(email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')), ' ', '') AS mail
    FROM src_customers
)
SELECT customer_id,
    nullif(regexp_replace(doc_no, '\P{Nd}', '', 'g'), '') AS doc_no,
    CASE WHEN regexp_full_match(mail, '[^@]+@[^@]+\.[^@]+') AND NOT regexp_matches(mail, '[\t-\r\x{85}\p{Z}]')
         THEN mail END AS email,
    nullif(regexp_replace(phone, '\P{Nd}', '', 'g'), '') AS phone
FROM compact
