SELECT product_id, group_id, group_size, survivor_id FROM ranked_products
