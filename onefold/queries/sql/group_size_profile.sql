SELECT entity, group_size, count(*) AS group_count, count(*) * group_size AS source_rows,
    count(*) * (group_size - 1) AS absorbed_rows
FROM (
    SELECT 'cliente' AS entity, group_size FROM golden_customers
    UNION ALL SELECT 'producto', group_size FROM golden_products
) GROUP BY entity, group_size
