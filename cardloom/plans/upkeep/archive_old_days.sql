SELECT name, subtypes, text, flavor, artist, multiverseid, imageurl,
    list(run_date ORDER BY run_date) AS run_dates, list(n ORDER BY run_date) AS copies
FROM (
    SELECT run_date, name, subtypes, text, flavor, artist, multiverseid, imageurl, count(*) AS n
    FROM final_cards
    WHERE run_date <= (SELECT max(run_date) FROM final_cards) - 7
    GROUP BY ALL
)
GROUP BY ALL
