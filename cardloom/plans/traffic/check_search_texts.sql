SELECT search_text,
    CASE
        WHEN search_text IS NULL THEN 'missing'
        WHEN search_text = '' THEN 'empty'
        WHEN NOT is_valid THEN 'malformed'
        WHEN NOT is_plain THEN 'pattern'
        ELSE 'plain'
    END AS kind,
    count(*) AS n_requests
FROM requests LEFT JOIN searches USING (search_text)
GROUP BY ALL
