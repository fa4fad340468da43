WITH compared AS (
    SELECT pairs.*,
        len(list_filter([1, 2, 3, 4], lambda place: a.sound[place] = b.sound[place]))::INTEGER AS name_similarity
    FROM duplicate_candidate_pairs pairs
    LEFT JOIN name_sounds a ON a.customer_id = id_a LEFT JOIN name_sounds b ON b.customer_id = id_b
)
SELECT id_a, id_b, name_similarity,
    if(same_doc, 100, 0) + if(same_email, 50, 0) + if(same_phone, 40, 0) + if(name_similarity >= 3, 20, 0) AS score,
    CASE WHEN same_doc THEN 'DUPLICADO EXACTO' WHEN score >= 70 THEN 'DUPLICADO PROBABLE'
         ELSE 'REVISIÓN MANUAL' END AS pair_class
FROM compared
