SELECT run_date, subtype, count(*) AS n_cards, count(DISTINCT nullif(name, '')) AS n_names,
    count(*) / any_value(d.n_cards) AS day_share
FROM (SELECT run_date, name, unnest(list_distinct(string_split(subtypes, ', '))) AS subtype FROM final_cards)
JOIN final_days d USING (run_date)
WHERE subtype <> '' GROUP BY run_date, subtype
