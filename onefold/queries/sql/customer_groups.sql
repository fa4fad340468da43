WITH RECURSIVE
links AS (
    SELECT DISTINCT a, b FROM customer_links
),
reach AS (
    SELECT customer_id, customer_id AS other FROM src_customers
    UNION
    SELECT reach.customer_id, links.b FROM reach JOIN links ON links.a = reach.other
),
grouped AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
