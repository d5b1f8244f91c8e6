SELECT raw_id, card_no, run_date, coalesce(card.artist, '') AS artist, card.cmc, card.coloridentity, card.colors,
    coalesce(card.flavor, '') AS flavor, coalesce(card.imageurl, '') AS imageurl,
    coalesce(card.multiverseid, '') AS multiverseid, coalesce(card.name, '') AS name, card.subtypes,
    coalesce(card.text, '') AS text
FROM raw_elements
