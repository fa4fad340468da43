SELECT 'producto' AS entity, product_id AS source_id, 'codigo_producto' AS field,
    product_code AS original_value, 'codigo de producto vacio o nulo' AS reason
FROM src_products WHERE product_code IS NULL OR regexp_full_match(product_code, '[\t-\r\x{85}\p{Z}]*')
UNION ALL
SELECT 'producto', product_id, 'precio', price::VARCHAR,
    CASE WHEN price < 0 THEN 'precio negativo' WHEN price = 0 THEN 'precio en cero' ELSE 'precio vacio o nulo' END
FROM src_products WHERE price IS NULL OR price <= 0
