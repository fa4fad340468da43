WITH cells AS (
    SELECT
        unnest(['doc_no', 'first_name', 'last_name', 'email', 'phone', 'address', 'city',
                'birth_date', 'registered_date', 'status']) AS field,
        unnest([r.doc_no, r.first_name, r.last_name, r.email, r.phone, r.address, r.city,
                r.birth_text, r.registered_text, r.status_text]) AS raw,
        unnest([c.doc_no, c.first_name, c.last_name, c.email, c.phone, c.address, c.city,
                c.birth_date::VARCHAR, c.registered_date::VARCHAR, c.status]) AS cleaned
    FROM src_customers r JOIN clean_customers c USING (customer_id)
)
SELECT field,
    count(*) FILTER (raw IS NULL) AS was_null,
    count(*) FILTER (raw IS NOT NULL AND cleaned IS NULL) AS discarded,
    count(*) FILTER (raw = cleaned) AS unchanged,
    count(*) FILTER (raw != cleaned) AS rewritten
FROM cells GROUP BY field
