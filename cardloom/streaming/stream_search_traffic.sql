SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (search_text = '') AS n_empty, count(DISTINCT visitor_id) AS n_visitors,
    avg(latency_ms) AS mean_latency_ms
FROM requests GROUP BY hour_start
