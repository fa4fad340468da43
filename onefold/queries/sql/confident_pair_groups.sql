WITH RECURSIVE
links AS (
    SELECT a, b FROM pair_partners WHERE confident
),
reach AS (
    SELECT customer_id, customer_id AS other FROM src_customers
    UNION
    SELECT reach.customer_id, links.b FROM reach JOIN links ON links.a = reach.other
),
grouped AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id),
across AS (
    SELECT a AS customer_id, count(*) AS open_reviews
    FROM pair_partners JOIN grouped own ON own.customer_id = a JOIN grouped theirs ON theirs.customer_id = b
    WHERE NOT confident AND own.group_id != theirs.group_id GROUP BY a
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(open_reviews, 0) AS open_reviews
FROM grouped LEFT JOIN across USING (customer_id)
