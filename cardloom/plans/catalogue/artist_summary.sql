SELECT artist_key, first(artist ORDER BY n_rows DESC, artist) AS artist, count(DISTINCT artist) AS n_spellings,
    count(DISTINCT nullif(name, '')) AS n_names, count(DISTINCT nullif(multiverseid, '')) AS n_ids,
    min(run_date) AS first_seen, max(run_date) AS last_seen
FROM (
    SELECT *, trim(regexp_replace(lower(artist), ' +', ' ', 'g'), ' ') AS artist_key,
        count(*) OVER (PARTITION BY artist) AS n_rows
    FROM final_cards
)
WHERE artist_key <> '' GROUP BY artist_key
