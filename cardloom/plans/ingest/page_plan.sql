SELECT *,
    CASE WHEN page_size > 0 AND declared_total > 0 THEN (declared_total + page_size - 1) // page_size END AS planned_pages,
    declared_total - page_size * (planned_pages - 1) AS last_page_cards
FROM (
    SELECT run_date, feed_id, max(declared) FILTER (page_no = 1) AS page_size,
        max(declared_total) FILTER (page_no = 1) AS declared_total
    FROM counted GROUP BY run_date, feed_id
)
