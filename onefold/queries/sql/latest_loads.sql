SELECT load_id, status, (row_number() OVER (PARTITION BY status ORDER BY load_id DESC))::INTEGER AS recency,
    * EXCLUDE (load_id, status)
FROM load_log WHERE status IN ('EXITOSO', 'FALLIDO') QUALIFY recency <= 10
