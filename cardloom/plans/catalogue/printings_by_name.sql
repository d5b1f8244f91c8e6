SELECT name, count(*) AS n_printings,
    count(DISTINCT nullif(artist, '')) AS n_artists, count(DISTINCT nullif(text, '')) AS n_texts,
    first(multiverseid ORDER BY number DESC, multiverseid, text) FILTER (number IS NOT NULL) AS newest_id,
    first(text ORDER BY number DESC, multiverseid, text) FILTER (number IS NOT NULL) AS newest_text
FROM (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(multiverseid, '[0-9]{1,18}') THEN multiverseid::BIGINT END AS number
    FROM newest_cards WHERE name <> ''
)
GROUP BY name
