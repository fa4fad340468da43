SELECT line_id,
    coalesce(stored.line_key, (SELECT coalesce(max(line_key), 0) FROM dst_lines)
        + row_number() OVER (PARTITION BY stored.line_key IS NULL ORDER BY line_id)) AS line_key,
    stored.line_key IS NULL AS is_new
FROM src_lines LEFT JOIN dst_lines stored USING (line_id)
