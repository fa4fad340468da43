SELECT survivor_id AS customer_id,
    any_value(doc_no ORDER BY member_rank) AS doc_no,
    any_value(first_name ORDER BY member_rank) AS first_name,
    any_value(last_name ORDER BY member_rank) AS last_name,
    any_value(email ORDER BY member_rank) AS email,
    any_value(phone ORDER BY member_rank) AS phone,
    any_value(address ORDER BY member_rank) AS address,
    any_value(city ORDER BY member_rank) AS city,
    any_value(birth_date ORDER BY member_rank) AS birth_date,
    any_value(registered_date ORDER BY member_rank) AS registered_date,
    any_value(status ORDER BY member_rank) AS status,
    string_agg(customer_id, ',' ORDER BY member_rank) AS source_ids,
    count(*) AS group_size
FROM clean_customers JOIN customer_survivor_map USING (customer_id) GROUP BY survivor_id
