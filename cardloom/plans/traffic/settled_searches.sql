SELECT request_id, visitor_id, requested_at, search_text,
    count(*) OVER burst AS n_keystrokes, min(requested_at) OVER burst AS started_at
FROM (
    SELECT *, count(*) FILTER (silence_before > 2000000)
        OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) AS burst_no
    FROM requests WHERE visitor_id IS NOT NULL
)
WINDOW burst AS (PARTITION BY visitor_id, burst_no)
QUALIFY coalesce(silence_after > 2000000, true) AND search_text <> ''
