SELECT * EXCLUDE (change_id, changed_at), change_id AS last_change_id,
    count(*) OVER (PARTITION BY customer_id) AS changes
FROM (SELECT DISTINCT * FROM customer_feed)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT * EXCLUDE (created_at, updated_at), NULL, 0 FROM src_customers ANTI JOIN customer_feed USING (customer_id)
