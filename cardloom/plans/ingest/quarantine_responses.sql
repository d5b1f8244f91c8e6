SELECT response_id,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'no_body'
        WHEN body IS NULL THEN 'not_json'
        WHEN elements IS NULL THEN 'no_cards'
        WHEN response_id IN (
            SELECT response_id FROM sent_elements
            WHERE json_type(card) NOT IN ('OBJECT', 'NULL') OR json_type(card, '$.subtypes') NOT IN ('ARRAY', 'NULL')
        ) THEN 'damaged'
        ELSE 'good'
    END AS verdict,
    elements IS NOT NULL AS accepted,
    len(elements)::INTEGER AS n_cards,
    CASE WHEN json_type(body, '$.error') = 'VARCHAR' THEN body ->> '$.error' END AS error_text
FROM responses
