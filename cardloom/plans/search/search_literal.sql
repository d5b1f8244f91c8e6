SELECT term_id, (row_number() OVER (PARTITION BY term_id ORDER BY doc_id))::INTEGER AS hit_no, doc_id, name,
    count(*) OVER (PARTITION BY term_id) AS n_hits
FROM (SELECT DISTINCT term_id, doc_id FROM search_terms JOIN served_fields ON contains(lower(content), lower(search_text)))
JOIN served_cards USING (doc_id)
QUALIFY hit_no <= 20
