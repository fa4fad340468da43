SELECT id_a AS a, id_b AS b, score, pair_class != 'REVISIÓN MANUAL' AS confident FROM duplicate_pair_scores
UNION ALL SELECT id_b, id_a, score, pair_class != 'REVISIÓN MANUAL' FROM duplicate_pair_scores
