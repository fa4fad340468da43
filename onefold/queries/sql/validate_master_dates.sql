SELECT 'cliente' AS entity, customer_id AS source_id, 'fecha_nacimiento' AS field,
    birth_date::VARCHAR AS original_value, 'fecha de nacimiento en el futuro' AS reason
FROM golden_customers WHERE birth_date > DATE '2026-07-18'
UNION ALL
SELECT 'cliente', customer_id, 'fecha_nacimiento', birth_date::VARCHAR, 'edad implicita mayor a 120 anios'
FROM golden_customers WHERE DATE '2026-07-18' - birth_date > 43800
UNION ALL
SELECT 'cliente', customer_id, 'fecha_registro', registered_date::VARCHAR, 'fecha de registro en el futuro'
FROM golden_customers WHERE registered_date > DATE '2026-07-18'
UNION ALL
SELECT 'cliente', customer_id, 'fecha_registro', registered_date::VARCHAR,
    'fecha de registro anterior a la fecha de nacimiento'
FROM golden_customers WHERE registered_date < birth_date
