WITH pairs AS (
    SELECT a.customer_id AS id_a, b.customer_id AS id_b FROM screening_keys a JOIN screening_keys b USING (doc)
    UNION SELECT a.customer_id, b.customer_id FROM screening_keys a JOIN screening_keys b USING (mail)
    UNION SELECT a.customer_id, b.customer_id FROM screening_keys a JOIN screening_keys b USING (tel)
)
SELECT id_a, id_b,
    (a.doc = b.doc) IS TRUE AS same_doc, (a.mail = b.mail) IS TRUE AS same_email, (a.tel = b.tel) IS TRUE AS same_phone
FROM pairs JOIN screening_keys a ON a.customer_id = id_a JOIN screening_keys b ON b.customer_id = id_b
WHERE id_a < id_b
