SELECT run_date, feed_id, page_no, card_no,
    card ->> '$.artist' AS artist,
    CASE WHEN json_type(card, '$.cmc') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (card ->> '$.cmc')::DOUBLE END AS cmc,
    CASE WHEN json_type(card, '$.colorIdentity') = 'ARRAY' THEN card ->> '$.colorIdentity[*]' END AS coloridentity,
    CASE WHEN json_type(card, '$.colors') = 'ARRAY' THEN card ->> '$.colors[*]' END AS colors,
    card ->> '$.flavor' AS flavor,
    card ->> '$.imageUrl' AS imageurl,
    card ->> '$.multiverseid' AS multiverseid,
    card ->> '$.name' AS name,
    CASE WHEN json_type(card, '$.subtypes') = 'ARRAY' THEN card ->> '$.subtypes[*]' END AS subtypes,
    card ->> '$.text' AS text
FROM sent_elements SEMI JOIN counted USING (response_id)
