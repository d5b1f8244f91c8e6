SELECT *, coalesce(n_rejected = 0 AND n_cards = declared_total, false) AS complete
FROM (
    SELECT run_date, feed_id, count(*) AS n_pages, count(*) FILTER (elements IS NULL) AS n_rejected,
        coalesce(sum(len(elements)), 0)::BIGINT AS n_cards, max(declared_total) AS declared_total
    FROM counted GROUP BY run_date, feed_id
)
