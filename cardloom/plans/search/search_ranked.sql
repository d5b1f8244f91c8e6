SELECT term_id, (row_number() OVER (PARTITION BY term_id ORDER BY tier, doc_id))::INTEGER AS hit_no,
    name, doc_id, tier, n_docs
FROM (
    SELECT term_id, name, first(doc_id ORDER BY tier, doc_id) AS doc_id, min(tier) AS tier, count(*) AS n_docs
    FROM (
        SELECT term_id, doc_id, coalesce(name, '') AS name, CASE WHEN in_name THEN 1 WHEN in_text THEN 2 ELSE 3 END AS tier
        FROM search_terms JOIN found USING (search_text) JOIN served_cards USING (doc_id)
    )
    GROUP BY term_id, name
)
QUALIFY hit_no <= 20
