-- Relations that several statements build on. Those that a statement doesn't mention are never computed.
WITH RECURSIVE
responses AS (
    SELECT *,
        regexp_extract_all(link, '(?:^|,)\s*<([^<>]*)>;\s*rel=(?:"next"|next)\s*(?:,|$)', 1)[1] AS next_url,
        try_cast(regexp_extract(count_header, '^ *([0-9]{1,12}) *$', 1) AS BIGINT) AS declared,
        try_cast(regexp_extract(total_header, '^ *([0-9]{1,12}) *$', 1) AS BIGINT) AS declared_total,
        CASE WHEN json_type(body, '$.cards') = 'ARRAY' THEN json_extract(body, '$.cards[*]') END AS elements
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM api_responses)
),
counted AS (
    SELECT * FROM responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_date, feed_id, page_no)
),
walks AS (
    SELECT run_date, feed_id, response_id, next_url, [page_no] AS path FROM counted WHERE page_no = 1
    UNION ALL
    SELECT c.run_date, c.feed_id, c.response_id, c.next_url, list_append(w.path, c.page_no)
    FROM walks w
    JOIN counted c ON c.run_date = w.run_date AND c.feed_id = w.feed_id AND c.url = w.next_url
    WHERE NOT list_contains(w.path, c.page_no)
),
reached AS (
    SELECT response_id, (min(len(path)) - 1)::INTEGER AS hops FROM walks GROUP BY response_id
),
sent_elements AS (
    SELECT response_id, run_date, feed_id, page_no,
        generate_subscripts(elements, 1)::INTEGER AS card_no, unnest(elements) AS card
    FROM responses
),
sent_cards AS (
    SELECT response_id, run_date, feed_id, page_no, card_no,
        coalesce(card ->> '$.name', '') AS name,
        coalesce(array_to_string(card ->> '$.subtypes[*]', ', '), '') AS subtypes,
        coalesce(card ->> '$.text', '') AS text,
        coalesce(card ->> '$.flavor', '') AS flavor,
        coalesce(card ->> '$.artist', '') AS artist,
        coalesce(card ->> '$.multiverseid', '') AS multiverseid,
        coalesce(card ->> '$.imageUrl', '') AS imageurl
    FROM sent_elements
),
sent_fields AS (
    SELECT run_date, entry.key AS field_name,
        CASE coalesce(json_type(entry.value), 'NULL')
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number'
        END AS kind
    FROM (
        SELECT run_date, unnest(map_entries(card::MAP(VARCHAR, JSON))) AS entry
        FROM sent_elements WHERE json_type(card) = 'OBJECT'
    )
),
raw_elements AS (
    SELECT raw_id, run_date, feed_id, page_no, generate_subscripts(cards, 1)::INTEGER AS card_no, unnest(cards) AS card
    FROM raw_pages
),
formatted AS (
    SELECT run_date,
        coalesce(card.name, '') AS name,
        coalesce(array_to_string(card.subtypes, ', '), '') AS subtypes,
        coalesce(card.text, '') AS text,
        coalesce(card.flavor, '') AS flavor,
        coalesce(card.artist, '') AS artist,
        coalesce(card.multiverseid, '') AS multiverseid,
        coalesce(card.imageurl, '') AS imageurl
    FROM raw_elements
),
final_days AS (
    SELECT run_date, count(*) AS n_cards, row_number() OVER by_date AS day_no,
        lag(run_date) OVER by_date AS prev_date, lead(run_date) OVER by_date AS next_date
    FROM final_cards GROUP BY run_date
    WINDOW by_date AS (ORDER BY run_date)
),
newest_cards AS (
    SELECT * FROM final_cards WHERE run_date = (SELECT max(run_date) FROM final_cards)
),
daily_cards AS (
    SELECT * FROM final_cards WHERE multiverseid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_date, multiverseid, name ORDER BY subtypes, text, flavor, artist, imageurl
    ) = 1
),
requests AS (
    SELECT *, epoch_us(lead(requested_at) OVER in_order) - epoch_us(requested_at) AS silence_after,
        epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_order) AS silence_before
    FROM (SELECT DISTINCT * FROM search_requests)
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)
),
-- DuckDB's regular expressions stand in for ECMAScript's. They agree on everyday patterns, not on look-around.
searches AS (
    SELECT *, try(regexp_matches('', expression, 'i')) IS NOT NULL AS is_valid,
        NOT regexp_matches(search_text, '[\\^$.|?*+()\[\]{}]') AS is_plain
    FROM (
        SELECT search_text, '.*' || search_text || '.*' AS expression, bool_or(is_saved) AS is_saved
        FROM (SELECT search_text, true AS is_saved FROM search_terms UNION SELECT search_text, false FROM search_requests)
        GROUP BY search_text
    )
),
served_fields AS (
    UNPIVOT (SELECT doc_id, name, text, artist FROM served_cards) ON name, text, artist INTO NAME field VALUE content
),
found AS (
    SELECT search_text, doc_id, bool_or(field = 'name') AS in_name, bool_or(field = 'text') AS in_text,
        bool_or(field = 'artist') AS in_artist,
        (row_number() OVER (PARTITION BY search_text ORDER BY doc_id))::INTEGER AS hit_no
    FROM searches
    JOIN served_fields ON CASE
        WHEN is_plain THEN contains(lower(content), lower(search_text))
        WHEN is_valid THEN regexp_matches(content, expression, 'i')
    END
    GROUP BY search_text, doc_id
),
final_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM final_cards
),
final_fields AS (
    SELECT row_id, unnest([name, text, artist]) AS content FROM final_rows
),
found_in_final AS (
    SELECT DISTINCT search_text, row_id, run_date, multiverseid, name
    FROM (SELECT * FROM searches WHERE is_saved)
    JOIN (SELECT DISTINCT content FROM final_fields) ON CASE
        WHEN is_plain THEN contains(lower(content), lower(search_text))
        WHEN is_valid THEN regexp_matches(content, expression, 'i')
    END
    JOIN final_fields USING (content)
    JOIN final_rows USING (row_id)
),
versions AS (
    SELECT name, subtypes, text, flavor, artist, multiverseid, imageurl,
        min(run_date) AS valid_from, last(next_date ORDER BY run_date) AS valid_to,
        (row_number() OVER (PARTITION BY multiverseid, name ORDER BY min(run_date)))::INTEGER AS version_no
    FROM (
        SELECT *, day_no - row_number() OVER (
            PARTITION BY name, subtypes, text, flavor, artist, multiverseid, imageurl ORDER BY run_date
        ) AS stretch
        FROM daily_cards JOIN final_days USING (run_date)
    )
    GROUP BY name, subtypes, text, flavor, artist, multiverseid, imageurl, stretch
)
