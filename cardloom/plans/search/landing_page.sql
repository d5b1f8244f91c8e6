SELECT (row_number() OVER (ORDER BY doc_id))::INTEGER AS hit_no,
    imageurl, name, subtypes, text, flavor, artist, multiverseid
FROM served_cards WHERE coalesce(name, text, artist) IS NOT NULL
QUALIFY hit_no <= 20
