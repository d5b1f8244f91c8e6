WITH dictionary AS (
    SELECT word, count(DISTINCT doc_id) AS n_docs
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(content), '\pL+')) AS word FROM served_fields)
    GROUP BY word
),
typos AS (
    SELECT lower(search_text) AS typo, count(*) AS n_requests FROM requests GROUP BY typo
    HAVING regexp_full_match(typo, '\pL{5,}')
),
-- DuckDB measures distance in bytes, so the letters of each pair are first renamed to one byte each.
measured AS (
    SELECT *, list_distinct(string_split(typo || word, '')) AS letters,
        levenshtein(
            array_to_string([chr(list_position(letters, x)) FOR x IN string_split(typo, '')], ''),
            array_to_string([chr(list_position(letters, x)) FOR x IN string_split(word, '')], '')
        )::INTEGER AS distance
    FROM (SELECT * FROM typos WHERE NOT EXISTS (FROM dictionary WHERE contains(word, typo)))
    JOIN dictionary ON abs(length(typo) - length(word)) <= 2 AND levenshtein(typo, word) <= 8
)
SELECT typo, word AS suggestion, distance, n_docs, n_requests
FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY typo ORDER BY distance, n_docs DESC, word) = 1
