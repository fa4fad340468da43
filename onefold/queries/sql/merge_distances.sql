WITH RECURSIVE distances(customer_id, hops) USING KEY (customer_id) AS (
    SELECT customer_id, 0 FROM customer_survivor_map WHERE member_rank = 1
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM distances JOIN customer_links ON a = customer_id
    WHERE b NOT IN (SELECT customer_id FROM recurring.distances)
)
SELECT own.customer_id, survivor_id, own.hops,
    first(b ORDER BY neighbour.hops, b) AS via_id,
    first(key_type ORDER BY neighbour.hops, b, key_type) AS via_key
FROM distances own
JOIN customer_survivor_map USING (customer_id)
JOIN customer_links ON a = own.customer_id
JOIN distances neighbour ON neighbour.customer_id = b
WHERE own.hops > 0
GROUP BY ALL
