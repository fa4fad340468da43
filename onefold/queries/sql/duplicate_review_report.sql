SELECT id_a, id_b, row_number() OVER (ORDER BY score DESC, id_a, id_b) AS report_rank,
    a.name AS name_a, b.name AS name_b, score, pair_class
FROM duplicate_pair_scores JOIN screening_keys a ON a.customer_id = id_a JOIN screening_keys b ON b.customer_id = id_b
