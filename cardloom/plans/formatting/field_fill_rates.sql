SELECT run_date, field_name, count(*) AS n_cards, count(*) FILTER (size IS NULL) AS n_null,
    count(*) FILTER (size = 0) AS n_empty, count(*) FILTER (size > 0) / count(*) AS fill_rate
FROM (
    SELECT run_date, len(card.artist) AS artist, len(card.cmc::VARCHAR) AS cmc,
        len(card.coloridentity) AS coloridentity, len(card.colors) AS colors, len(card.flavor) AS flavor,
        len(card.imageurl) AS imageurl, len(card.multiverseid) AS multiverseid, len(card.name) AS name,
        len(card.subtypes) AS subtypes, len(card.text) AS text
    FROM raw_elements
) UNPIVOT INCLUDE NULLS (size FOR field_name IN (COLUMNS(* EXCLUDE run_date)))
GROUP BY run_date, field_name
