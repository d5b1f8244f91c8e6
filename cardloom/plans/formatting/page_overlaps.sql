SELECT run_date, feed_id, card.multiverseid, coalesce(card.name, '') AS name, count(DISTINCT page_no) AS n_pages,
    min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS n_copies
FROM raw_elements WHERE card.multiverseid <> ''
GROUP BY ALL HAVING n_pages > 1
