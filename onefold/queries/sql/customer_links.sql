SELECT one.customer_id AS a, other.customer_id AS b, key_type, key_value
FROM customer_match_keys one JOIN customer_match_keys other USING (key_type, key_value)
WHERE one.customer_id != other.customer_id
