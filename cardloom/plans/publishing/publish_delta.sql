WITH held AS (
    SELECT doc_id, struct_pack(name, subtypes, text, flavor, artist, multiverseid, imageurl) AS card,
        row_number() OVER (PARTITION BY card ORDER BY doc_id) AS copy
    FROM served_cards
),
wanted AS (
    SELECT true AS is_wanted, struct_pack(name, subtypes, text, flavor, artist, multiverseid, imageurl) AS card,
        row_number() OVER (PARTITION BY card) AS copy
    FROM newest_cards
)
SELECT CASE WHEN doc_id IS NULL THEN 'insert' WHEN is_wanted THEN 'keep' ELSE 'delete' END AS outcome,
    doc_id, unnest(card)
FROM held FULL JOIN wanted USING (card, copy)
