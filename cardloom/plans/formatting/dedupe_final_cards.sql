SELECT run_date, name, subtypes, text, flavor, artist, multiverseid, imageurl,
    (sum(copies) OVER card)::BIGINT AS n_copies, count(*) OVER card AS n_variants
FROM (SELECT *, count(*) AS copies FROM final_cards GROUP BY ALL)
WINDOW card AS (
    PARTITION BY run_date, multiverseid, name,
        CASE WHEN multiverseid = '' THEN [subtypes, text, flavor, artist, imageurl] END
)
QUALIFY row_number() OVER (card ORDER BY subtypes, text, flavor, artist, imageurl) = 1
