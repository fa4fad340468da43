WITH RECURSIVE
links AS (
    SELECT DISTINCT a, b FROM customer_links JOIN customer_key_blocks USING (key_type, key_value) WHERE customers <= 10
),
reach AS (
    SELECT customer_id, customer_id AS other FROM src_customers
    UNION
    SELECT reach.customer_id, links.b FROM reach JOIN links ON links.a = reach.other
),
grouped AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id),
ignored AS (
    SELECT customer_id, count(*) AS ignored_keys
    FROM customer_match_keys JOIN customer_key_blocks USING (key_type, key_value) WHERE customers > 10 GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(ignored_keys, 0)::INTEGER AS ignored_keys
FROM grouped LEFT JOIN ignored USING (customer_id)
