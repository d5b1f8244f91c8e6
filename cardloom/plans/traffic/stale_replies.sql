SELECT request_id, visitor_id, search_text, requested_at + to_milliseconds(latency_ms) AS ended_at,
    min(ended_at) OVER (
        PARTITION BY visitor_id ORDER BY requested_at, request_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS overtaken_at
FROM requests WHERE visitor_id IS NOT NULL AND latency_ms >= 0
QUALIFY overtaken_at < ended_at
