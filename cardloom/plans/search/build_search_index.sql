SELECT substr(lowered, place, 3) AS gram, count(DISTINCT doc_id) AS n_docs,
    min(doc_id) AS min_doc_id, max(doc_id) AS max_doc_id
FROM (SELECT doc_id, lower(content) AS lowered, unnest(range(1, length(lowered) - 1)) AS place FROM served_fields)
GROUP BY gram
