SELECT term_id, hit_no, doc_id, name, subtypes, text, flavor, artist, multiverseid, imageurl
FROM search_terms JOIN found USING (search_text) JOIN served_cards USING (doc_id)
WHERE hit_no <= 20
