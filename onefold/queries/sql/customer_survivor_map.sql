WITH scored AS (
    SELECT customer_id, group_id, list_count([doc_no, first_name, last_name, email, phone, address, city,
        birth_date::VARCHAR, registered_date::VARCHAR, status])::INTEGER AS completeness
    FROM clean_customers JOIN customer_groups USING (customer_id)
)
SELECT customer_id, first_value(customer_id) OVER ranking AS survivor_id, completeness,
    row_number() OVER ranking AS member_rank
FROM scored WINDOW ranking AS (PARTITION BY group_id ORDER BY completeness DESC, customer_id)
