SELECT *,
    min(product_id) OVER whole AS group_id,
    count(*) OVER whole AS group_size,
    first_value(product_id) OVER ranking AS survivor_id,
    row_number() OVER ranking AS member_rank
FROM clean_products
WINDOW whole AS (PARTITION BY upper(product_code), if(product_code IS NULL, product_id, NULL)),
    ranking AS (whole ORDER BY list_count([product_code, product_name, category, price::VARCHAR]) DESC, product_id)
