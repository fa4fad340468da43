SELECT field, field_value, count(*) AS holders
FROM (
    SELECT unnest(['doc_no', 'email', 'phone']) AS field, unnest([doc_no, email, phone]) AS field_value
    FROM clean_customer_contacts
)
WHERE field_value IS NOT NULL
GROUP BY field, field_value
QUALIFY holders >= greatest(5, sum(holders) OVER (PARTITION BY field) / 10000)
