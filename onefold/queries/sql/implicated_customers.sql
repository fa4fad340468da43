SELECT a AS customer_id, count(*) AS partners, count(*) FILTER (confident) AS confident_partners,
    max(score) AS best_score, first(b ORDER BY score DESC, b) AS best_partner_id
FROM pair_partners GROUP BY a
