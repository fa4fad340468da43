SELECT product_id,
    nullif(trim(regexp_replace(product_code, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS product_code,
    nullif(trim(regexp_replace(product_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS product_name,
    nullif(trim(regexp_replace(category, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS category,
    price,
    CASE WHEN upper(regexp_replace(status_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
              IN ('INACTIVO', 'I', '0', 'FALSE', 'NO') THEN 'INACTIVO' ELSE 'ACTIVO' END AS status
FROM src_products
