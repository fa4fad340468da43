WITH tidied AS (
    SELECT customer_id,
        nullif(trim(regexp_replace(first_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS first_name,
        nullif(trim(regexp_replace(last_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS last_name,
        nullif(trim(regexp_replace(address, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS address,
        nullif(trim(regexp_replace(city, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS city
    FROM src_customers
)
SELECT customer_id,
    array_to_string(list_transform(string_split(lower(first_name), ' '), lambda word, place:
        CASE WHEN place > 1 AND word IN ('de', 'del', 'la', 'las', 'los', 'y') THEN word
             ELSE upper(word[1]) || word[2:] END), ' ') AS first_name,
    array_to_string(list_transform(string_split(lower(last_name), ' '), lambda word, place:
        CASE WHEN place > 1 AND word IN ('de', 'del', 'la', 'las', 'los', 'y') THEN word
             ELSE upper(word[1]) || word[2:] END), ' ') AS last_name,
    address, city
FROM tidied
