SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
    last(search_text ORDER BY requested_at, request_id) FILTER (search_text <> '') AS last_text
FROM (
    SELECT *, count(*) FILTER (silence_before > 1800000000)
        OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) AS visit_no
    FROM requests WHERE visitor_id IS NOT NULL
)
GROUP BY visitor_id, visit_no
