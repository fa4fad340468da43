WITH placed AS (
    SELECT customer_id, customer_key, survivor_id, first_value(customer_key) OVER (
        PARTITION BY coalesce(survivor_id, customer_id) ORDER BY customer_id != survivor_id, customer_key) AS kept_key
    FROM dst_customers LEFT JOIN customer_survivor_map USING (customer_id)
)
SELECT customer_id, customer_key, coalesce(survivor_id, customer_id) AS new_customer_id, kept_key AS new_customer_key,
    CASE WHEN survivor_id IS NULL THEN 'gone' WHEN customer_id = survivor_id THEN 'current'
         WHEN customer_key = kept_key THEN 'renamed' ELSE 'retired' END AS action,
    (SELECT count(*) FROM dst_invoices i WHERE i.customer_key = placed.customer_key) AS invoices
FROM placed
