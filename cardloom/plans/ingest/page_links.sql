SELECT response_id, next_url,
    regexp_extract_all(link, '(?:^|,)\s*<([^<>]*)>;\s*rel=(?:"prev"|prev)\s*(?:,|$)', 1)[1] AS prev_url,
    regexp_extract_all(link, '(?:^|,)\s*<([^<>]*)>;\s*rel=(?:"first"|first)\s*(?:,|$)', 1)[1] AS first_url,
    regexp_extract_all(link, '(?:^|,)\s*<([^<>]*)>;\s*rel=(?:"last"|last)\s*(?:,|$)', 1)[1] AS last_url,
    next_url IS NULL AS is_end
FROM responses
