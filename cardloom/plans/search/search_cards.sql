SELECT (row_number() OVER (ORDER BY doc_id))::INTEGER AS hit_no, *
FROM served_cards
WHERE regexp_matches(name, 'ember|ælv', 'i')
    OR regexp_matches(text, 'ember|ælv', 'i')
    OR regexp_matches(artist, 'ember|ælv', 'i')
QUALIFY hit_no <= 20
