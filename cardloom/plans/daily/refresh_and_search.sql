SELECT term_id,
    (row_number() OVER (PARTITION BY term_id ORDER BY name, multiverseid, subtypes, text, flavor, artist, imageurl))::INTEGER
        AS hit_no,
    name, subtypes, text, flavor, artist, multiverseid, imageurl
FROM search_terms
JOIN searches USING (search_text)
JOIN (SELECT * FROM formatted WHERE run_date = (SELECT max(run_date) FROM raw_pages)) ON CASE
    WHEN is_plain THEN contains(lower(name), lower(search_text))
        OR contains(lower(text), lower(search_text))
        OR contains(lower(artist), lower(search_text))
    WHEN is_valid THEN regexp_matches(name, expression, 'i')
        OR regexp_matches(text, expression, 'i')
        OR regexp_matches(artist, expression, 'i')
END
QUALIFY hit_no <= 20
