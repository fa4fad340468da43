SELECT 'detalle' AS entity, line_id AS source_id, 'cantidad' AS field, quantity::VARCHAR AS original_value,
    'cantidad debe ser mayor a cero' AS reason
FROM src_lines WHERE quantity <= 0
UNION ALL
SELECT 'detalle', line_id, 'precio_unitario', unit_price::VARCHAR, 'precio unitario negativo'
FROM src_lines WHERE unit_price < 0
UNION ALL
SELECT 'detalle', line_id, 'total_linea', line_total::VARCHAR,
    'total_linea (' || line_total || ') no coincide con cantidad*precio-descuento (' || computed || ')'
FROM (SELECT *, quantity * unit_price::DECIMAL(28, 2) - discount AS computed FROM src_lines)
WHERE abs(line_total - computed) > 0.01
