-- DuckDB counts edits in bytes, so the characters of each pair are first renamed to single bytes.
WITH people AS (
    SELECT customer_id, group_id, birth_date, lower(first_name || ' ' || last_name) AS name
    FROM clean_customers JOIN customer_groups USING (customer_id)
),
pairs AS (
    SELECT a.customer_id AS id_a, b.customer_id AS id_b, birth_date, a.name AS name_a, b.name AS name_b,
        list_distinct(string_split(a.name || b.name, '')) AS alphabet
    FROM people a JOIN people b USING (birth_date)
    WHERE a.customer_id < b.customer_id AND a.group_id != b.group_id AND abs(length(a.name) - length(b.name)) <= 2
),
measured AS (
    SELECT id_a, id_b, birth_date, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(name_a, '')], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(name_b, '')], '')
    )::INTEGER AS edits
    FROM pairs
)
SELECT * FROM measured WHERE edits <= 2
