WITH facet_values AS (
    SELECT doc_id, 'artist' AS facet, artist AS facet_value FROM served_cards
    UNION
    SELECT doc_id, 'subtype', unnest(string_split(subtypes, ', ')) FROM served_cards
)
SELECT term_id, facet,
    (row_number() OVER (PARTITION BY term_id, facet ORDER BY count(*) DESC, facet_value))::INTEGER AS facet_rank,
    facet_value, count(*) AS n_docs
FROM search_terms JOIN found USING (search_text) JOIN facet_values USING (doc_id)
WHERE facet_value <> ''
GROUP BY term_id, facet, facet_value
QUALIFY facet_rank <= 5
