SELECT key_type, key_value, count(*) AS customers, min(customer_id) AS first_id, max(customer_id) AS last_id
FROM customer_match_keys GROUP BY ALL HAVING count(*) > 1
