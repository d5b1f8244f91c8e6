WITH RECURSIVE known AS (SELECT DISTINCT name, nullif(multiverseid, '') AS id FROM final_cards WHERE name <> ''),
related AS (
    SELECT name, name AS relative FROM known
    UNION
    SELECT r.name, b.name FROM related r JOIN known a ON a.name = r.relative JOIN known b ON b.id = a.id
)
SELECT r.name, min(relative) AS family_name, count(DISTINCT relative) AS n_names, count(DISTINCT id) AS n_ids
FROM related r JOIN known k ON k.name = r.relative
GROUP BY r.name
