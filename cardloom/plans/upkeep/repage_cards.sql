SELECT run_date, (place + 99) // 100 AS page_no, count(*)::INTEGER AS n_cards, total_cards,
    CASE WHEN max(place) < total_cards THEN page_no + 1 END AS next_page,
    list(struct_pack(name, subtypes, text, flavor, artist, multiverseid, imageurl) ORDER BY place) AS cards
FROM (
    SELECT *, count(*) OVER (PARTITION BY run_date) AS total_cards,
        row_number() OVER (PARTITION BY run_date ORDER BY name, multiverseid, subtypes, text, flavor, artist, imageurl)
            AS place
    FROM final_cards
)
GROUP BY run_date, page_no, total_cards
