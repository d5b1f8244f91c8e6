SELECT search_text, NOT is_valid AS malformed, count(*) AS n_searches, count(DISTINCT visitor_id) AS n_visitors
FROM requests JOIN searches USING (search_text) ANTI JOIN found USING (search_text)
WHERE visitor_id IS NOT NULL AND coalesce(silence_after > 2000000, true)
GROUP BY search_text, is_valid
