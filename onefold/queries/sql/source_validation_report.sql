SELECT
    (SELECT count(*) FROM src_customers) AS customers,
    (SELECT count(*) FROM inconsistent_customers) AS inconsistent_customers,
    (SELECT count(*) FROM duplicate_pair_scores WHERE pair_class != 'REVISIÓN MANUAL') AS duplicate_pairs,
    (SELECT count(*) FROM implicated_customers) AS implicated_customers,
    (SELECT count(*) FROM load_log WHERE status = 'FALLIDO') AS load_errors
