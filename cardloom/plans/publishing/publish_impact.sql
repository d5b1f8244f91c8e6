WITH served AS (
    SELECT DISTINCT search_text, coalesce(multiverseid, '') AS multiverseid, coalesce(name, '') AS name, 1 AS was_found
    FROM found JOIN served_cards USING (doc_id)
),
newest AS (
    SELECT DISTINCT search_text, multiverseid, name, 1 AS is_found
    FROM found_in_final WHERE run_date = (SELECT max(run_date) FROM final_cards)
)
SELECT term_id, count(was_found + is_found) AS n_kept,
    count(is_found) - n_kept AS n_gained, count(was_found) - n_kept AS n_lost
FROM search_terms
LEFT JOIN (SELECT * FROM served FULL JOIN newest USING (search_text, multiverseid, name)) USING (search_text)
GROUP BY term_id
