SELECT DISTINCT term_id, doc_id FROM search_terms JOIN served_fields ON contains(lower(content), lower(search_text))
