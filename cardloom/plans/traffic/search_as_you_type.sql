SELECT request_id, search_text, CASE WHEN is_valid THEN coalesce(ids, []) END AS doc_ids
FROM requests
LEFT JOIN searches USING (search_text)
LEFT JOIN (SELECT search_text, list(doc_id ORDER BY doc_id) AS ids FROM found WHERE hit_no <= 20 GROUP BY search_text)
    USING (search_text)
