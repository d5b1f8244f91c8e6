SELECT run_date, feed_id, count(*) FILTER (counts) AS n_pages, count(*) FILTER (NOT counts) AS n_retries,
    coalesce(sum(declared) FILTER (counts), 0)::BIGINT AS cards_fetched,
    arg_max(declared_total, page_no) FILTER (counts) AS declared_total, max(fetched_at) AS last_fetched_at
FROM (SELECT *, response_id IN (SELECT response_id FROM counted) AS counts FROM responses)
GROUP BY run_date, feed_id
