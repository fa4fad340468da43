SELECT survivor_id AS product_id,
    any_value(product_code ORDER BY member_rank) AS product_code,
    any_value(product_name ORDER BY member_rank) AS product_name,
    any_value(category ORDER BY member_rank) AS category,
    any_value(price ORDER BY member_rank) AS price,
    any_value(status ORDER BY member_rank) AS status,
    string_agg(product_id, ',' ORDER BY member_rank) AS source_ids,
    count(*) AS group_size
FROM ranked_products GROUP BY survivor_id
