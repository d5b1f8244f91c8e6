WITH day_cards AS (
    SELECT run_date, name, text, artist, multiverseid FROM final_cards
    UNION ALL
    SELECT run_date, name, text, artist, multiverseid FROM formatted ANTI JOIN final_days USING (run_date)
),
dated AS (
    SELECT request_id, search_text, max(run_date) AS run_date
    FROM requests
    LEFT JOIN (SELECT DISTINCT run_date FROM day_cards) ON epoch_us(run_date + TIME '18:56:00') <= epoch_us(requested_at)
    GROUP BY ALL
),
results AS (
    SELECT search_text, run_date, count(*) AS n, list(multiverseid ORDER BY name, multiverseid)[:20] AS ids
    FROM (SELECT DISTINCT search_text, run_date FROM dated)
    JOIN searches USING (search_text)
    JOIN day_cards USING (run_date)
    WHERE CASE
        WHEN is_plain THEN contains(lower(name), lower(search_text))
            OR contains(lower(text), lower(search_text))
            OR contains(lower(artist), lower(search_text))
        WHEN is_valid THEN regexp_matches(name, expression, 'i')
            OR regexp_matches(text, expression, 'i')
            OR regexp_matches(artist, expression, 'i')
    END
    GROUP BY search_text, run_date
)
SELECT request_id, run_date AS serving_date,
    CASE WHEN is_valid THEN coalesce(n, 0) END AS n_hits,
    CASE WHEN is_valid THEN coalesce(ids, []) END AS shown_ids
FROM dated
LEFT JOIN searches USING (search_text)
LEFT JOIN results USING (search_text, run_date)
