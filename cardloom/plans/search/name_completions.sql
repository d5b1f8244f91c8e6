SELECT left(lower(name), keystrokes) AS typed,
    (row_number() OVER (PARTITION BY typed ORDER BY n_docs DESC, name))::INTEGER AS offer_no, name, n_docs
FROM (
    SELECT name, count(*) AS n_docs, unnest(generate_series(1, least(length(lower(name)), 10))) AS keystrokes
    FROM served_cards WHERE name <> '' GROUP BY name
)
QUALIFY offer_no <= 5
