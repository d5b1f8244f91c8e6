SELECT doc_id, count(DISTINCT run_date) AS n_days, max(run_date) AS last_seen,
    CASE
        WHEN last_seen IS NULL THEN 'unbacked'
        WHEN last_seen = (SELECT max(run_date) FROM final_cards) THEN 'current'
        ELSE 'outdated'
    END AS freshness
FROM (SELECT doc_id, coalesce(COLUMNS(* EXCLUDE doc_id), '') FROM served_cards)
LEFT JOIN final_cards USING (name, subtypes, text, flavor, artist, multiverseid, imageurl)
GROUP BY doc_id
