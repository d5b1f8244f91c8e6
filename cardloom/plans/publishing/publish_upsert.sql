WITH latest AS (
    SELECT * FROM daily_cards QUALIFY run_date = max(run_date) OVER (PARTITION BY multiverseid, name)
)
SELECT doc_id AS old_doc_id, name, subtypes, text, flavor, artist, multiverseid, imageurl, run_date AS last_seen
FROM latest LEFT JOIN (SELECT doc_id, multiverseid, name FROM served_cards) USING (multiverseid, name)
UNION ALL
SELECT doc_id, name, subtypes, text, flavor, artist, multiverseid, imageurl, NULL
FROM served_cards ANTI JOIN latest USING (multiverseid, name)
