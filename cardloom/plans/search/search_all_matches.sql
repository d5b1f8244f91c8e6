SELECT term_id, doc_id, in_name, in_text, in_artist FROM search_terms JOIN found USING (search_text)
