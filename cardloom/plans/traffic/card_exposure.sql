SELECT doc_id, coalesce(sum(n), 0)::BIGINT AS n_matched, coalesce(sum(n) FILTER (hit_no <= 20), 0)::BIGINT AS n_shown
FROM served_cards
LEFT JOIN found USING (doc_id)
LEFT JOIN (SELECT search_text, count(*) AS n FROM requests GROUP BY search_text) USING (search_text)
GROUP BY doc_id
