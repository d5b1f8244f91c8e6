SELECT term_id, multiverseid, name, min(run_date) AS first_date
FROM search_terms
JOIN found_in_final USING (search_text)
ANTI JOIN (SELECT * FROM found JOIN served_cards USING (doc_id)) USING (search_text, multiverseid, name)
WHERE multiverseid <> ''
GROUP BY ALL
