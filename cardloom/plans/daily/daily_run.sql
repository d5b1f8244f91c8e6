WITH downloaded AS (SELECT * FROM sent_cards SEMI JOIN reached USING (response_id))
SELECT name, subtypes, text, flavor, artist, multiverseid, imageurl
FROM downloaded WHERE run_date = (SELECT max(run_date) FROM downloaded)
UNION ALL
SELECT name, subtypes, text, flavor, artist, multiverseid, imageurl
FROM served_cards WHERE NOT EXISTS (FROM downloaded)
