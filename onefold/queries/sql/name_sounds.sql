WITH letters AS (
    SELECT customer_id, upper(regexp_replace(trim(name, ' '), '[^A-Za-z]', '-', 'g')) AS text FROM screening_keys
),
coded AS (
    SELECT *, string_split(translate(text[1] || regexp_replace(text[2:], '[HW]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', '012301200224550126230102020'), '') AS digits
    FROM letters WHERE text[1] BETWEEN 'A' AND 'Z'
)
SELECT customer_id, rpad(concat(text[1], array_to_string(list_filter(digits, lambda digit, place:
    place > 1 AND digit != '0' AND digit != digits[place - 1]), '')), 4, '0') AS sound
FROM coded
