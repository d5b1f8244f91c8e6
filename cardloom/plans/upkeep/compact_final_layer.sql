SELECT strftime(run_date, '%Y') AS run_year, strftime(run_date, '%m') AS run_month, strftime(run_date, '%d') AS run_day,
    count(*) AS n_cards,
    count(DISTINCT (name, subtypes, text, flavor, artist, multiverseid, imageurl)) AS n_distinct,
    sum(length(concat(name, subtypes, text, flavor, artist, multiverseid, imageurl)))::BIGINT AS n_chars
FROM final_cards GROUP BY run_date
