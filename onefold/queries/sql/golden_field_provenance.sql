WITH cells AS (
    SELECT customer_id AS member_id, survivor_id, member_rank,
        unnest(['doc_no', 'first_name', 'last_name', 'email', 'phone', 'address', 'city',
                'birth_date', 'registered_date', 'status']) AS field,
        unnest([doc_no, first_name, last_name, email, phone, address, city,
                birth_date::VARCHAR, registered_date::VARCHAR, status]) AS cell
    FROM clean_customers JOIN customer_survivor_map USING (customer_id)
)
SELECT survivor_id AS customer_id, field,
    arg_min(member_id, member_rank) FILTER (cell IS NOT NULL) AS donor_id,
    (donor_id != survivor_id) IS TRUE AS was_filled,
    count(DISTINCT cell) AS distinct_values
FROM cells GROUP BY survivor_id, field HAVING count(*) > 1
